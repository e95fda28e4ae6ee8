"""Column-level building blocks.

All of these are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal and turned into a double only at the end, so a
# total does not depend on how rows were split over tasks.  Four decimal
# places keep cents exact and leave room for sub-cent prices.
MONEY_TYPE = "decimal(22,4)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money value as an exact decimal."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, returned as a double (null when no value)."""
    return F.sum(money(c)).cast("double")


def cents(c: str | Column) -> Column:
    """A double rounded half-up to cents from its shortest decimal form, as an exact decimal."""
    return F.round(_col(c).cast("string").cast("decimal(38,12)"), 2)


def money_avg(c: str | Column) -> Column:
    """Mean of a money column computed on exact decimals, returned as a double."""
    return F.avg(money(c)).cast("double")


def parse_timestamp_ntz(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text to a timestamp without time zone; unparseable text gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_single_json(text) -> Column:
    """The one JSON value that makes up the whole text, as a VARIANT; null for anything else.

    The parser stops after the first complete value.  So the text is put into
    an array with its own hash behind it, which comes second only if the text
    is a single value.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant"))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds of exact elapsed time from start to end (negative if earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end)).cast("bigint")


# Appended after every non-letter so that ``initcap``, which starts a word
# only after a space, starts one after any non-letter; removed afterwards.
# A private-use character followed by a space.
_WORD_MARK = "\ue000 "


def title_case(c: str | Column) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``initcap`` starts words only after spaces, so a mark ending in a space
    is put after every non-letter, ``initcap`` applied and the marks taken
    out again: 'aNNe-marie' gives 'Anne-Marie' and "o'dell" gives "O'Dell".
    A word-initial 'ß', which ``initcap`` keeps, becomes 'Ss' as in Unicode
    title case.  Only built-in string functions are used, so the expression
    is compiled with the rest of the projection.
    """
    marked = F.regexp_replace(_col(c), r"([^\p{L}])", "$1" + _WORD_MARK)
    capitalised = F.regexp_replace(F.initcap(marked), _WORD_MARK, "")
    return F.regexp_replace(capitalised, r"(^|[^\p{L}])ß", "$1Ss")


def not_equal_keep_nulls(c: str | Column, value) -> Column:
    """``c != value`` that keeps rows where ``c`` is null."""
    return ~_col(c).eqNullSafe(F.lit(value))


def classify(cases: Sequence[tuple[Column, object]], default) -> Column:
    """First matching condition wins; ``default`` for everything else, null included."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def update_where(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace values exactly equal to a key of ``mapping``; keep every other value."""
    col = _col(c)
    expr = None
    for wrong, right in mapping.items():
        cond = col == F.lit(wrong)
        expr = F.when(cond, F.lit(right)) if expr is None else expr.when(cond, F.lit(right))
    return expr.otherwise(col) if expr is not None else col


def scale_to_int(c: str | Column, factor: float, to: str = "int") -> Column:
    """A number or numeric text times ``factor``, cut off to a whole number; null for bad input or if it doesn't fit ``to``.

    Exact: both are taken as decimals of up to six places, so 10 times 1.1 is 11 and not a little less.
    """
    product = F.try_multiply(_col(c).try_cast("decimal(25,6)"), F.lit(str(factor)).cast("decimal(12,6)"))
    return product.try_cast("decimal(38,6)").try_cast(to)


def array_element(c: str | Column, index: int | Column) -> Column:
    """Zero-based array element; null when the array is null or too short."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.get(_col(c), idx)


def format_amount(c: str | Column, digits: int = 2) -> Column:
    """Text with ',' thousands separators and exactly ``digits`` decimals, rounded half-even."""
    return F.format_number(F.bround(_col(c).cast("decimal(38,10)"), digits), digits)
