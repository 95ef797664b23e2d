"""String column expressions for identifiers, labels and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

# The separator between a subscriber's add-on names, and the label used when there are none.
ADDON_SEPARATOR = " & "
NO_ADDON = "None"


def slug(text: Column | str) -> Column:
    """A tag value for use in addresses: ``Set-top Box (4K)`` becomes ``set-top-box-4k``."""
    stripped = regexp_replace(translate(text, "()", ""), r"(?U)^\s+|\s+\z", "")
    return translate(lower(stripped), " ", "-")


def series_id(name: Column | str, suffix: str) -> Column:
    """Build a chart series ID: ``kids/teen`` becomes ``kids-teen-<suffix>``."""
    return concat(translate(name, "/", "-"), lit(f"-{suffix}"))


def dated_id(date_col: str, entity_col: str, separator: str = "_") -> Column:
    """Build a report row ID from a date and an entity, such as ``2017-08-30_ch7``."""
    return concat_ws(separator, col(date_col).cast("string"), entity_col)


def strip_ascii_space(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(" \t\n\r\f\v"))


def genre_names(category_col: str = "category") -> Column:
    """The distinct genres of a category, which is one name or a list like ``[drama, comedy]``."""
    text = col(category_col)
    is_list = text.startswith("[") & text.endswith("]")
    list_contents = substring(text, 2, length(text) - 2)
    names = when(is_list, split(list_contents, ",")).when(text.isNotNull(), array(text))
    return array_distinct(array_remove(transform(names, lambda name: trim(name)), ""))


def addon_label(names: Column | str) -> Column:
    """Join an array of add-on names into one label, such as ``FILM & SPORT``."""
    return when(size(names) > 0, array_join(names, ADDON_SEPARATOR)).otherwise(NO_ADDON)
