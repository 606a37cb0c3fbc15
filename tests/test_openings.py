"""The opening book beside a plain one."""

from collections import Counter

from kifu.operators.openings import opening_book
from kifu.plans import corpus_jobs
from tests import plain_sgf

LINES = "abcdefghijklmnopqrs"


def plain_openings(content):
    """The openings of one file, each in its least form."""
    text = plain_sgf.strip_leading(content.decode("latin-1"))
    if plain_sgf.unparsable_reason(text):
        return []
    main = []
    for token in plain_sgf.tokens(text):
        if token == ")":
            break
        if isinstance(token, tuple):
            main.append((token[0], "".join(token[1][0].replace("\\", "").split())))
    sizes = [v for name, v in main if name == "SZ"]
    if (sizes and sizes[0] != "19") or any(name in ("AB", "AW", "AE") for name, _ in main):
        return []
    moves = []
    for colour, v in [m for m in main if m[0] in ("B", "W")][:10]:
        if v in ("", "tt"):
            moves.append((colour, None))
        elif len(v) == 2 and set(v) <= set(LINES):
            moves.append((colour, (LINES.index(v[0]), LINES.index(v[1]))))
        else:
            break
    turns = [lambda x, y: (x, y), lambda x, y: (18 - y, x), lambda x, y: (18 - x, 18 - y), lambda x, y: (y, 18 - x)]
    turns += [lambda x, y, t=t: t(y, x) for t in turns]

    def written(turn, k):
        return " ".join(c + ("--" if p is None else "".join(LINES[i] for i in turn(*p))) for c, p in moves[:k])

    return [min(written(t, k) for t in turns) for k in range(1, len(moves) + 1)]


def plain_book(files):
    games = Counter()
    for dataset, content in files:
        winner = plain_sgf.game(plain_sgf.strip_leading(content.decode("latin-1")))[1]
        games.update((dataset, opening, winner) for opening in plain_openings(content))
    found = {}
    for (dataset, opening, winner), n in games.items():
        row = found.setdefault((dataset, opening), {"black": 0, "white": 0, "none": 0})
        row[winner] += n
    return {(d, o, len(o.split()), sum(w.values()), w["black"], w["white"], w["none"]) for (d, o), w in found.items()}


def test_odd_games(spark):
    # Games made up for the test.
    games = [
        b"(;SZ[19]RE[B+R];B[pd];W[dp];B[pp])", b"(;RE[W+R];B[dd];W[pp];B[dp])", b"(;B[p d];W[];B[tt];W[zz];B[aa])",
        b"(;SZ[13];B[pd])", b"(;AB[pd];W[dd])", b"(;SZ[ 19 ];B[Pd])", b"(;B[pd](;W[dd])(;W[dp]))", b"(;RE[0])", b"(;B[pd]", b"",
        b"(;B[j\\j];W[aa][bb];B[ba];W[ab];B[sa];W[as];B[ss];W[cc];B[qq];W[cq];B[qc];W[jj])",
    ]
    files = [(d, g) for d in ("KGS", "GoGoD") for g in games] + [("KGS", games[0])]
    found = opening_book(spark.createDataFrame(files, "dataset_name string, content binary"))
    assert {tuple(r) for r in found.collect()} == plain_book(files)
    assert ("KGS", "Bdd", 1, 5, 2, 1, 2) in plain_book(files)


def test_whole_corpus(spark, data_dir):
    for tables in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        files = corpus_jobs.corpus.corpus_files(corpus_jobs.read_listing(spark, tables), keep=("path", "content"))
        want = plain_book([(r["dataset_name"], bytes(r["content"])) for r in files.select("dataset_name", "content").collect()])
        rows = corpus_jobs.opening_book(spark, tables).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want
