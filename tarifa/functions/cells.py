"""Column expressions over scanned cells (``struct<kind, text, num>``).

A cell is null when empty. ``kind`` is ``str`` (value in ``text``), ``num`` (value in ``num``),
``bool`` (``num`` 1 or 0) or ``date`` (ISO text in ``text``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() and the \s class treat as white space, written as a Java
# regex character-class body (Java's own \s is ASCII-only).
WS = r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# The same characters as plain text.
WS_TEXT = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
# Word characters for whole-word matching: Unicode letters and digits plus underscore.
WORD = r"\p{L}\p{N}_"

CELL_SCHEMA = "struct<kind:string,text:string,num:double>"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_CHEAP_FUNCTIONS = {"get", "element_at", "try_element_at"}


def _simple_node(node) -> bool:
    kind = node.getClass().getSimpleName()
    if kind in ("UnresolvedAttribute", "Literal", "UnresolvedNamedLambdaVariable"):
        return True
    if kind == "UnresolvedExtractValue":
        return _simple_node(node.child()) and _simple_node(node.extraction())
    if kind == "UnresolvedFunction" and str(node.functionName()).lower() in _CHEAP_FUNCTIONS:
        args = node.arguments()
        return all(_simple_node(args.apply(i)) for i in range(args.size()))
    return False


def is_simple(c: Column) -> bool:
    """True for column references, literals, lambda variables and element or field access
    of those: expressions cheap enough to repeat inside a helper. Anything else (or an
    expression that cannot be inspected) counts as not simple."""
    try:
        return _simple_node(c._jc.node())
    except Exception:
        return False


def let(value, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of a Column).

    A helper that uses its input several times would otherwise copy the input's whole
    expression into each use; for plain column references nothing is bound.
    """
    value = col(value)
    if is_simple(value):
        return body(value)
    return F.get(F.transform(F.array(value), body), 0)


def strip(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like Python's str.strip)."""
    return F.btrim(col(c), F.lit(WS_TEXT))


def nullif_empty(c) -> Column:
    return F.nullif(col(c), F.lit(""))


def whole_word(words: str) -> str:
    """Regex matching any of the ``|``-separated words as a whole word.

    What stands before a word is only looked at where the word itself was found.
    """
    found = "|".join(f"{w}(?<![{WORD}]{w})" for w in words.split("|"))
    return f"(?:{found})(?![{WORD}])"


def _sci_to_python(s: Column) -> Column:
    """Python's repr of a double from Java's scientific form ('1.2345E7' -> '12345000.0',
    '1.0E-4' -> '0.0001', '1.0E16' -> '1e+16')."""
    pat = r"^(-?)(\d)(?:\.(\d+))?E(-?\d+)$"
    parts = F.struct(
        F.regexp_extract(s, pat, 1).alias("sign"),
        F.regexp_extract(s, pat, 2).alias("lead"),
        F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "").alias("frac"),
        F.regexp_extract(s, pat, 4).try_cast("int").alias("exp"),
    )

    def render(p: Column) -> Column:
        sign, lead, frac, exp = p["sign"], p["lead"], p["frac"], p["exp"]
        digits = F.concat(lead, frac)
        frac_part = F.substring(digits, exp + 2, 400)
        plain_pos = F.concat(sign, F.rpad(digits, exp + 1, "0"), F.lit("."), F.when(frac_part == "", "0").otherwise(frac_part))
        plain_neg = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        sci = F.concat(
            sign,
            lead,
            F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
            F.lit("e"),
            F.when(exp < 0, "-").otherwise("+"),
            F.when(F.abs(exp) < 10, F.concat(F.lit("0"), F.abs(exp).cast("string"))).otherwise(F.abs(exp).cast("string")),
        )
        return F.when((exp >= 0) & (exp < 16), plain_pos).when((exp < 0) & (exp >= -4), plain_neg).otherwise(sci)

    return let(parts, render)


def double_repr(x) -> Column:
    """Shortest decimal text of a double as Python prints it: '1001.0', '12.5',
    '12345678.9', '1e+16', '0.00015'. Scientific notation from 1e16 up and below 1e-4."""

    def body(s: Column) -> Column:
        return (
            F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == "NaN", F.lit("nan"))
            .when(s == "Infinity", F.lit("inf"))
            .when(s == "-Infinity", F.lit("-inf"))
            .when(~s.contains("E"), s)
            .otherwise(_sci_to_python(s))
        )

    return let(col(x).cast("string"), body)


def cell_string(cell) -> Column:
    """The cell as text: str and date cells give their text, numbers their Python decimal
    form ('1001.0'), booleans True or False; an empty cell gives null."""

    def body(c: Column) -> Column:
        return (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c["kind"] == "num", double_repr(c["num"]))
            .when(c["kind"] == "bool", F.when(c["num"] != 0, "True").otherwise("False"))
            .otherwise(c["text"])
        )

    return let(cell, body)


def is_blank(cell) -> Column:
    """Missing, or a str cell whose text is empty after stripping. Numbers, dates and
    booleans are never blank."""

    def body(c: Column) -> Column:
        return c.isNull() | ((c["kind"] == "str") & (F.coalesce(strip(c["text"]), F.lit("")) == ""))

    return let(cell, body)


def str_cell(text) -> Column:
    """A str cell holding ``text`` (null text gives an empty cell)."""

    def body(t: Column) -> Column:
        return F.when(t.isNotNull(), F.struct(F.lit("str").alias("kind"), t.alias("text"), F.lit(None).cast("double").alias("num")))

    return let(text, body)


def non_null_count(cells) -> Column:
    return F.size(F.filter(col(cells), lambda c: c.isNotNull()))
