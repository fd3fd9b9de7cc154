"""Column expressions for parsing CSV lines and validating headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamhealth.feeds import TIME_HEADER, Feed, Field

# Matches a comma and the following field, which may be quoted.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?![^,])|[^,]*+)'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces. Tabs count as content."""
    return F.trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Quotes are escaped by doubling; backslashes are literal.

    Unlike ``from_csv``, this needs no schema up front and preserves the actual field count.
    """

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), inner).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def is_header_candidate(line: Column) -> Column:
    """Check for a field naming the time column. All valid headers match; other lines rarely do."""
    return F.lower(line).contains(TIME_HEADER) & line.rlike(
        f'(?i)(^|,)"?{TIME_HEADER}"?(,|$)'
    )


def header_names(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if it is null or blank."""
    return F.when(~is_blank(line), split_fields(line)).otherwise(F.array())


def find_field_index(field: Field, names: Column) -> Column:
    """Return a field's zero-based index in the lowercase header names, or null if it is absent."""
    positions = (F.array_position(names, name.lower()) for name in field.header_names)
    return (F.nullif(sum(positions), F.lit(0)) - 1).cast("int")


def get_header_error(feed: Feed, names: Column) -> Column:
    """Return the validation error for lowercase header names, or null if they match the feed.

    Column order and unknown names are ignored.
    """
    duplicates = F.filter(
        names, lambda name, i: (name != "") & (F.array_position(names, name) <= i)
    )
    duplicate_names = F.array_join(F.sort_array(F.array_distinct(duplicates)), ", ")
    error = F.when(
        F.size(duplicates) > 0, F.concat(F.lit("the header repeats "), duplicate_names)
    )
    for field in feed.fields:
        aliases = field.header_names
        match_count = F.size(
            F.array_intersect(names, F.lit([name.lower() for name in aliases]))
        )
        if len(aliases) > 1:
            alias_names = " and ".join(aliases)
            error = error.when(
                match_count > 1, f"the header is ambiguous: it has both {alias_names}"
            )
        if field.default is None:
            error = error.when(
                match_count == 0, f"the header lacks {' or '.join(aliases)}"
            )
    return error
