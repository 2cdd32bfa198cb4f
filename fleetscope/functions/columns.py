"""Column helpers.  Each returns a built-in expression, so it stays inside codegen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: ColumnOrName) -> Column:
    """A missing value rendered as ''."""
    return F.coalesce(col(c), F.lit(""))


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Service epoch milliseconds as a timestamp (read in the UTC session zone)."""
    return F.timestamp_millis(col(c))


def from_epoch_seconds(c: ColumnOrName) -> Column:
    return F.timestamp_seconds(col(c))


def is_true(c: ColumnOrName) -> Column:
    """True only for true; a NULL flag reads as false."""
    return F.coalesce(col(c), F.lit(False))


def visible(deleted: ColumnOrName = "deleted", support: ColumnOrName = "support") -> Column:
    """A user that is neither deleted nor a support account (NULL flags mean not set)."""
    return ~is_true(deleted) & ~is_true(support)


def normalized_email(c: ColumnOrName) -> Column:
    """Addresses compared trimmed of blanks and in lower case."""
    return F.lower(F.trim(col(c)))


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def wildcard_match(c: ColumnOrName, query: str) -> Column:
    """Case-insensitive match of ``*query*``: '*' is any run, everything else literal.

    An empty query matches every row, NULL names included.
    """
    if query == "":
        return F.lit(True)
    pattern = "%" + _escape_like(query).replace("*", "%") + "%"
    return is_true(col(c).ilike(pattern))


def contains_ignore_case(c: ColumnOrName, text: str) -> Column:
    return F.lower(col(c)).contains(F.lower(F.lit(text)))


def keyword_match(c: ColumnOrName, include: Sequence[str], exclude: Sequence[str]) -> Column:
    """Contains every include text and no exclude text, ignoring case.

    Empty lists pass; a NULL value passes only when ``include`` is empty.
    """
    cond = F.lit(True)
    for text in include:
        cond = cond & is_true(contains_ignore_case(c, text))
    for text in exclude:
        cond = cond & ~is_true(contains_ignore_case(c, text))
    return cond


def email_domain(c: ColumnOrName) -> Column:
    """Text after the first '@', case and blanks kept; NULL when there is no '@'."""
    e = col(c)
    at = F.instr(e, "@")
    return F.when(at > 0, F.substr(e, at + 1))


# Leading decorations of dataflow names, removed once each in this order: a run of
# digits, a run of underscores, 'Glue_', 'Glue', a run of spaces.
FLOW_NAME_PREFIX = r"^[0-9]*_*(?:Glue_)?(?:Glue)? *"


def normalized_flow_name(c: ColumnOrName) -> Column:
    return F.regexp_replace(col(c), FLOW_NAME_PREFIX, "")


def first_number(c: ColumnOrName) -> Column:
    """The first run of ASCII digits anywhere in the text as an int (NULL if none)."""
    return F.nullif(F.regexp_extract(col(c), "([0-9]+)", 1), F.lit("")).try_cast("int")


def right_closed_bins(c: ColumnOrName, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the bin (lo, hi] holding the value; NULL outside every bin."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    v = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        hit = (v > F.lit(lo)) & (v <= F.lit(hi))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


# A well-formed address: local part of letters, digits and . _ % + - starting with a
# letter or digit, '@', a host of letters, digits, '.' and '-', then a 2-7 letter suffix.
# \A and \z anchor the whole text, so a trailing newline does not pass.
VALID_EMAIL = r"\A[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,7}\z"


def valid_email(c: ColumnOrName) -> Column:
    return col(c).rlike(VALID_EMAIL)


def json_array_text(c: ColumnOrName) -> Column:
    """An array as JSON text; a missing array gives '[]'."""
    return F.coalesce(F.to_json(col(c)), F.lit("[]"))


def json_object(**fields: ColumnOrName) -> Column:
    """A flat JSON object text with every listed key (a NULL value is written as null)."""
    return F.to_json(F.struct(*[col(v).alias(k) for k, v in fields.items()]),
                     {"ignoreNullFields": "false"})


def manual_flow(inputs: ColumnOrName = "inputs", schedule: ColumnOrName = "scheduleInfo") -> Column:
    """No input triggers the flow on update and it has no schedule ('{}' is a schedule)."""
    triggered = is_true(F.exists(col(inputs), lambda i: is_true(i["executeFlowWhenUpdated"])))
    return ~triggered & col(schedule).isNull()
