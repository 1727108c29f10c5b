"""Text expressions: word wrapping, labels and Unicode normal forms."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wrap_words(text: Column | str, width: int = 12) -> Column:
    """Greedy word wrap at ``width`` characters on blanks, lines joined by a newline.

    Each line is the longest run of whole words that fits; a word longer than
    ``width`` stands alone on its line.  Blanks between lines are dropped.
    """
    text = F.col(text) if isinstance(text, str) else text
    line = rf"(\S(?:.{{0,{width - 2}}}\S)?|\S+)(?: +|$)"
    return F.array_join(F.regexp_extract_all(text, F.lit(line), 1), "\n")


def na_text(value: Column | str) -> Column:
    """Text of a value for labels, with null printed as NA."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit("NA"))


def label(*parts: Column | str) -> Column:
    """Concatenate literal strings and columns; null columns print as NA.

    Plain ``str`` parts are literals; pass ``F.col(name)`` for columns.
    """
    return F.concat(*[F.lit(p) if isinstance(p, str) else na_text(p) for p in parts])


def iso_date(value: Column | str) -> Column:
    """A date as yyyy-MM-dd text."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("date").cast("string")  # ``date_format`` would make a moment of each date first


def squash_blanks(text: Column | str) -> Column:
    """Trim and collapse every run of Unicode white space to one blank."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def tidy_label(text: Column | str) -> Column:
    """Without white space (no-break blanks too) at the ends, and with inner runs of blanks made one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), " {2,}", " ")


# The Unicode helpers below are the only Python this package runs on
# executors.  Pickling this module by value ships them with each task, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _name_key(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()


def fold_text(value: str | None) -> str | None:
    """Python form of ``folded_text``: trimmed, blanks collapsed, lower case, no accents."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", " ".join(value.split()).lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Normal form of a name: NFC, trimmed, inner blanks collapsed, lower case.

    Spark has no Unicode normalisation function, so this small Arrow-batched
    helper does it; apply it to distinct values, not to every fact row.
    """
    return names.map(_name_key, na_action="ignore")


@F.pandas_udf(T.StringType())
def folded_text(texts: pd.Series) -> pd.Series:
    """Text trimmed, blanks collapsed, lower-cased and stripped of accents."""
    return texts.map(fold_text, na_action="ignore")
