"""Archive download links on index pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An absolute URL: http, https, ftp or file scheme in any case, then URL
# characters, not ending in ? ! : , . or ;  (the archive index link pattern).
URL_PATTERN = "(?i)(https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]"

# Lines worth scanning mention a zip archive inside an href attribute.
LINE_MARKS = (".zip", "href=")

LINE_BREAK = r"\r\n|\r|\n"
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def page_links(html: Column) -> Column:
    """All URLs on the archive lines of a page, in page order, duplicates kept."""
    lines = F.transform(F.split(html, LINE_BREAK), lambda l: F.regexp_replace(l, EDGE_BLANKS, ""))
    kept = F.filter(lines, lambda l: l.contains(LINE_MARKS[0]) & l.contains(LINE_MARKS[1]))
    return F.flatten(F.transform(kept, lambda l: F.regexp_extract_all(l, F.lit(URL_PATTERN), 0)))


def url_file_name(url: Column) -> Column:
    """Last segment of a URL's path; query and fragment excluded."""
    path = F.regexp_replace(F.regexp_replace(url, r"#.*$", ""), r"\?.*$", "")
    path = F.regexp_replace(path, r"(?i)^[a-z][a-z0-9+.-]*://[^/]*", "")
    return F.substring_index(path, "/", -1)
