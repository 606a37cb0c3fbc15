"""Reference SQL (DuckDB dialect) for the file-listing jobs, used as test oracles."""

SGF_FILE_SCAN = """
SELECT regexp_replace(path, '^file:', '') AS file_name, modification_time, length
FROM sgf_files
WHERE (starts_with(path, 'file:/srv/go/data/KGS/') OR starts_with(path, 'file:/srv/go/data/GoGoD/'))
  AND ends_with(path, '.sgf')
"""

CORPUS_PATH_FILTER = """
SELECT path, corpus, CASE WHEN contains(path, 'KGS') THEN 'KGS' ELSE 'GoGoD' END AS dataset_name
FROM (
  SELECT path, 'KGS' AS corpus FROM sgf_files
  WHERE starts_with(path, 'file:/srv/go/data/KGS/') AND contains(path, '-19-') AND ends_with(path, '.sgf')
  UNION ALL
  SELECT path, 'GoGoD' FROM sgf_files
  WHERE starts_with(path, 'file:/srv/go/data/GoGoD/') AND NOT contains(path, 'Non') AND ends_with(path, '.sgf')
)
"""

DUPLICATE_RECORDS = """
SELECT path, sha256(content) AS content_hash, count(*) OVER (PARTITION BY content) AS copies
FROM sgf_files QUALIFY copies > 1
"""
