"""Course-stage codes derived from class names and report stage text.

Three rules exist side by side because the sources differ: the dashboard SQL
rule (leftmost code anywhere in the name), the snapshot-diff rule (first code
of a priority list found as a whole word) and the report rule (first keyword
of a priority list found inside the stage text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.functions import constants as K
from classpulse.functions.text import col_


def sql_stage(name: str | Column) -> Column:
    """Leftmost case-insensitive stage code in a class name, upper-cased and
    renamed (TTM as TEA, IE_FRA as FRA); null when none."""
    hit = F.upper(F.regexp_extract(col_(name), f"(?i)({K.SQL_STAGE_PATTERN})", 1))
    out = F.nullif(hit, F.lit(""))
    for old, new in K.SQL_STAGE_RENAMES.items():
        out = F.when(out == F.lit(old), F.lit(new)).otherwise(out)
    return out


def _whole_word(word: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}_]){word}(?![\p{{L}}\p{{N}}_])"


def word_stage(name: str | Column) -> Column:
    """First stage of the priority list found as a whole word in the
    upper-cased name; '?' when none (also for null or blank names)."""
    up = F.upper(col_(name))
    out = F.lit(K.UNKNOWN_STAGE)
    for word in reversed(K.WORD_STAGES):
        code = K.WORD_STAGE_RENAMES.get(word, word)
        out = F.when(up.rlike(_whole_word(word)), F.lit(code)).otherwise(out)
    return F.when(up.isNull(), F.lit(K.UNKNOWN_STAGE)).otherwise(out)


def report_stage(stage_full: str | Column) -> Column:
    """First keyword of the report list contained in the upper-cased stage
    text, as its code; '?' when none."""
    up = F.upper(F.coalesce(col_(stage_full), F.lit("")))
    out = F.lit(K.UNKNOWN_STAGE)
    for word, code in reversed(K.REPORT_STAGE_KEYWORDS):
        out = F.when(up.contains(word), F.lit(code)).otherwise(out)
    return out


def class_code(name: str | Column) -> Column:
    """Trimmed text before the first ' - ' of a class name."""
    return F.trim(F.split(col_(name), " - ", 2).getItem(0))
