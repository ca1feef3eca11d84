"""Free-text and header-name cleaning."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarifa.functions.cells import WS, col, nullif_empty, strip


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """Unicode NFKC compatibility normalization ('5 ㎏' -> '5 kg'). Spark has no built-in."""
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


# Characters NFKC leaves unchanged on their own: ASCII and the Latin-1 letters and symbols
# without a compatibility mapping (so accented Spanish text stays on the JVM). The Latin-1
# characters left out (no-break space, ª, º, ², ³, ¹, ¼, ½, ¾, µ and the spacing accents
# ¨ ¯ ´ ¸) do change, as does anything beyond Latin-1 (combining marks included).
NFKC_STABLE = r"\x00-\x7F\xA1-\xA7\xA9\xAB-\xAE\xB0\xB1\xB6\xB7\xBB\xBF-\xFF"


# Characters that cleaning never changes. Written one by one, Java looks them up in a table.
PLAIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_ .,;:()/%áéíóúñüÁÉÍÓÚÑÜ" + r"\-"


def _is_plain(c: Column) -> Column:
    return c.rlike(rf"\A[{PLAIN}]*+\z")


def _needs_nfkc(c: Column) -> Column:
    return ~_is_plain(c) & c.rlike(f"[^{NFKC_STABLE}]")


def _finish_text(s: Column) -> Column:
    kept = F.regexp_replace(s, rf"[^\p{{L}}\p{{N}}_{WS}.,;:()\-/%]", "")
    collapsed = F.regexp_replace(kept, f"[{WS}]+", " ")
    return nullif_empty(strip(F.when(_is_plain(s) & ~s.contains("  "), s).otherwise(collapsed)))


def clean_text_columns(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Add (or replace) one cleaned-text column per ``out name: input string``.

    Cleaning: strip, empty gives null; Unicode NFKC; keep letters, digits, underscore, white
    space and . , ; : ( ) - / %; collapse white space; strip; empty gives null. Case is kept.
    The steps are separate projections so that every input is evaluated once, and all
    columns share one batched Python call for NFKC (only non-ASCII values are sent).
    """
    names = list(columns)
    pre = [nullif_empty(strip(col(c))).alias(f"_pre_{i}") for i, c in enumerate(columns.values())]
    keep = [c for c in df.columns if c not in columns]
    staged = df.select(*keep, *pre)
    nf = [nfkc(F.when(_needs_nfkc(F.col(f"_pre_{i}")), F.col(f"_pre_{i}"))).alias(f"_nf_{i}") for i in range(len(names))]
    staged = staged.select("*", *nf)
    out = [_finish_text(F.coalesce(F.col(f"_nf_{i}"), F.col(f"_pre_{i}"))).alias(n) for i, n in enumerate(names)]
    return staged.select(*keep, *out)


def clean_text(raw) -> Column:
    """One value cleaned as in :func:`clean_text_columns`, for use inside an expression."""
    given = nullif_empty(strip(col(raw)))
    return _finish_text(F.coalesce(nfkc(F.when(_needs_nfkc(given), given)), given))


# Characters kept by the header slug before accents are removed (Python's \s included).
_SLUG_KEEP = rf"[^a-zA-Z0-9áéíóúñü{WS}]"
# White space that Unicode compatibility decomposition turns into a plain space.
_COMPAT_SPACES = r"[\x{A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]"


def header_slug(raw) -> Column:
    """Clean a header cell into a column name, or null when it comes out empty.

    In order: delete characters outside ASCII letters, digits, white space and lower-case
    á é í ó ú ñ ü; spaces become '_'; lower-case; accents dropped; runs of '_' collapsed
    and trimmed. So 'CÓDIGO' gives 'cdigo' and 'IVA %' gives 'iva'.
    """
    s = strip(col(raw))
    s = F.regexp_replace(s, _SLUG_KEEP, "")
    s = F.regexp_replace(s, " ", "_")
    s = F.lower(s)
    s = F.translate(s, "áéíóúñü", "aeiounu")
    s = F.regexp_replace(s, _COMPAT_SPACES, " ")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return nullif_empty(s)
