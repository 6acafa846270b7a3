"""Column functions that parse the simulator's text keys.

Every function takes and returns a ``Column`` and is built from Spark's
built-in expressions, so it stays inside whole-stage code generation and
never calls back into Python.  Java regular expressions are ASCII-only by
default; ``(?U)`` makes ``\\s``, ``\\S``, ``\\w`` and ``\\W`` Unicode-aware so
link names such as ``Østre Allé`` are treated as words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where
    ``body`` uses it inside the lambda of another array function."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


# Blank, tab, line feed, carriage return, form feed and vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\x0b"


def trim_ascii_ws(c: Column | str) -> Column:
    """Remove ASCII white space from both ends without a regular expression;
    the cheap trim for raw export fields, applied to every field of every
    line."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def squeeze_ws(c: Column | str) -> Column:
    """Remove all white space, as used for control types like ``TWSC\\t``."""
    return F.regexp_replace(_col(c), _ANY_SPACE, "")


def movement_node_no(movement: Column | str) -> Column:
    """Node number: the leading digits of a movement label, null if none."""
    return F.regexp_extract(_col(movement), r"^([0-9]+)", 1).try_cast("int")


def movement_links(movement: Column | str) -> tuple[Column, Column]:
    """From-link and to-link names of a movement label.

    ``from``: text after the first ``:`` up to the next ``@``; ``to``: the same
    searched from the first ``@`` on.  One non-word character right after the
    colon is skipped and names are stripped; a missing name is ``''``.  An
    empty from-link takes the to-link's name, because disambiguation rules
    are keyed on that spelling.
    """
    m = _col(movement)
    raw_from = strip_ws(F.regexp_extract(m, r"(?U)^[^:]*:\W?([^@]*)", 1))
    to_link = strip_ws(F.regexp_extract(m, r"(?U)^[^@]*@[^:]*:\W?([^@]*)", 1))
    from_link = F.when((raw_from == "") & (to_link != ""), to_link).otherwise(raw_from)
    return from_link, to_link


def approach_of(direction_results: Column | str) -> Column:
    """Approach of a report direction: its first two consecutive non-space
    characters (``NET (Route 9)`` gives ``NE``), null if there are none."""
    return F.nullif(F.regexp_extract(_col(direction_results), r"(?U)(\S{2})", 1), F.lit(""))


def split_link_segment(label: Column | str) -> tuple[Column, Column, Column]:
    """``link-start-end`` (feet) to three integers; all null unless the trimmed
    label has exactly three integer parts."""
    parts = F.split(strip_ws(label), "-")
    ok = (F.size(parts) == 3) & parts.getItem(0).rlike(r"^[0-9]+$") & parts.getItem(1).rlike(
        r"^[0-9]+$"
    ) & parts.getItem(2).rlike(r"^[0-9]+$")
    link = F.when(ok, parts.getItem(0).try_cast("int"))
    st = F.when(ok, parts.getItem(1).try_cast("int"))
    end = F.when(ok & link.isNotNull() & st.isNotNull(), parts.getItem(2).try_cast("int"))
    link = F.when(end.isNotNull(), link)
    st = F.when(end.isNotNull(), st)
    return link, st, end


def numbered_run(simrun: Column | str) -> Column:
    """Run number of a simrun made only of digits (``'3'`` gives 3); exported
    summaries such as ``AVG`` or ``STDDEV`` give null."""
    s = strip_ws(simrun)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("int"))


def base_name(path: Column | str) -> Column:
    """File name without its folders."""
    return F.substring_index(_col(path), "/", -1)


def run_from_file_name(path: Column | str) -> Column:
    """Run number from an export file name: the digits between the last ``_``
    and the extension of the base name (``a_b_001.rsr`` gives 1)."""
    return F.regexp_extract(base_name(path), r"_([0-9]+)\.[^.]*$", 1).try_cast("int")


def file_kind(path: Column | str) -> Column:
    """Lower-cased extension after the last dot of the base name."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^.]*)$", 1))


def normalize_column_name(raw: Column | str) -> Column:
    """Snake-case an export header name.

    Inserts ``_`` inside camel case (``VehNo`` -> ``veh_no``), deletes ``$``,
    ``)`` and ``.``, turns ``:``, backslash and ``(`` into ``_``, strips and
    lower-cases: ``VEHS(ALL)`` -> ``vehs_all``, ``t(Entry)`` -> ``t_entry``.
    """
    s = F.regexp_replace(_col(raw), r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(s, r"(?U)([a-z\d])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"[$).]", "")
    s = F.regexp_replace(s, r"[:\\(]", "_")
    return F.lower(strip_ws(s))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
