"""Path rules for corpus files: scheme stripping, dataset labels, corpus filters.

All tests are case-sensitive substring tests on the whole path, folders
included, as the corpora have always been selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default corpus roots and the raw download folder of the deployment.
DATA_ROOT = "file:/srv/go/data/"
KGS_ROOT = DATA_ROOT + "KGS/"
GOGOD_ROOT = DATA_ROOT + "GoGoD/"

# File-name rules: KGS archives of 19x19 games carry '-19-' in their folder
# name; GoGoD keeps non-19x19 games in folders named 'Non...'.
RECORD_SUFFIX = ".sgf"
KGS_MARK = "-19-"
GOGOD_EXCLUDE = "Non"


def strip_scheme(path: Column) -> Column:
    """Path without a leading ``file:`` scheme."""
    return F.regexp_replace(path, r"^file:", "")


def dataset_label(path: Column) -> Column:
    """'KGS' if the path mentions KGS anywhere, else 'GoGoD'."""
    return F.when(path.contains("KGS"), F.lit("KGS")).otherwise(F.lit("GoGoD"))


def kgs_rule(path: Column) -> Column:
    return path.contains(KGS_MARK) & path.endswith(RECORD_SUFFIX)


def gogod_rule(path: Column) -> Column:
    return ~path.contains(GOGOD_EXCLUDE) & path.endswith(RECORD_SUFFIX)


def last_segment(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def drop_extension(name: Column) -> Column:
    """Name without its last '.'-extension; a name without '.' is unchanged."""
    return F.regexp_replace(name, r"\.[^.]*$", "")
