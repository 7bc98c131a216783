"""Text cleaning expressions: trimming, owner keys and display addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.config import OWNER_PLACEHOLDERS, RESIDENCE_APARTMENTS

# The white-space class of the rules: space, tab, LF, CR, FF, VT.
WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result (or null) becomes null."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


# The same white-space characters, for trimming.
WS_CHARS = " \t\n\r\f\x0b"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind in the rules' class."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def strip_nul(c: Column | str) -> Column:
    return F.regexp_replace(col_(c), "\\x00", "")


def collapse_ws(c: Column | str) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(col_(c), f"{WS_CLASS}+", " ")


def upper_each(c: Column | str) -> Column:
    """Upper-case character by character; one without a single upper-case character (as in ``Groß``) stays."""
    c = col_(c)
    each = F.transform(
        F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0)),
        lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x),
    )
    return F.when(F.length(F.upper(c)) == F.length(c), F.upper(c)).otherwise(F.array_join(each, ""))


def owner_text(c: Column | str) -> Column:
    """Owner spelling normalised to its key text (before placeholders are removed).

    Steps, in this order: null as empty, trim spaces, upper-case, collapse
    white-space runs, drop a trailing run of commas, dots and white space.
    """
    v = F.trim(F.coalesce(col_(c), F.lit("")))
    v = collapse_ws(upper_each(v))
    return F.regexp_replace(v, f"(?:[,.]|{WS_CLASS})+\\z", "")


def key_or_null(v: Column | str, placeholders=OWNER_PLACEHOLDERS) -> Column:
    """Empty text and placeholder spellings mean no owner."""
    v = col_(v)
    return F.when((v == "") | v.isin(*placeholders), F.lit(None).cast("string")).otherwise(v)


def owner_key(c: Column | str, placeholders=OWNER_PLACEHOLDERS) -> Column:
    """Normalised owner key of a raw owner spelling, or null for no owner."""
    return key_or_null(owner_text(c), placeholders)


def display_address(housenum: Column | str, street: Column | str, apt: Column | str) -> Column:
    """``<house> <street>[, APT <apt>]``, upper-case and single-spaced; never null.

    ``RES`` and ``RESI`` apartments (any case) add no clause; ``RES1`` does.
    """
    h, s, a = blank_to_null(housenum), blank_to_null(street), blank_to_null(apt)
    base = F.concat_ws(" ", h, s)
    with_apt = F.when(
        a.isNotNull() & ~F.upper(a).isin(*RESIDENCE_APARTMENTS),
        F.concat(base, F.lit(", APT "), a),
    ).otherwise(base)
    return F.trim(collapse_ws(upper_each(with_apt)))


def strict_number(c: Column | str, dtype: str, label: str, strict: bool = True, required: bool = False) -> Column:
    """Parse trimmed digits as ``dtype``; anything else fails the job, and so does a blank if ``required``.

    A blank that is not required is null.

    With ``strict=False`` an unparsable value becomes null instead (for
    reports that show what a strict load would reject).
    """
    t = F.trim(col_(c))
    parsed = t.try_cast(dtype)
    digits = t.rlike("^[+-]?[0-9]+\\z")
    if not strict:
        return F.when(digits, parsed)
    blank = t.isNull() | (t == "")
    return (
        F.when(blank & F.lit(not required), F.lit(None).cast(dtype))
        .when(digits & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"unparsable {label}: "), F.coalesce(t, F.lit("")))).cast(dtype))
    )


def remove_apt_suffix(address: Column | str, apt: Column | str) -> Column:
    """Address without its own trailing ``, APT <apt>`` clause, when it ends with it."""
    addr = col_(address)
    a = upper_each(F.trim(col_(apt)))
    suffix = F.concat(F.lit(", APT "), a)
    return F.when(
        a.isNotNull() & (a != "") & addr.endswith(suffix),
        F.substring(addr, F.lit(1), F.length(addr) - F.length(suffix)),
    ).otherwise(addr)
