"""SQL expressions for handling missing values, trimming whitespace and normalizing labels."""

from string import ascii_lowercase, ascii_uppercase

from terrapanel.functions.quoting import literal, sql_literals

# Placeholders that spreadsheets and statistics packages write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property. By default, Spark's ``trim`` only removes spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_missing(text: str) -> str:
    """Check whether the text is null or exactly matches a missing-value token. Never evaluates to null."""
    return f"({text} IS NULL OR {text} IN ({sql_literals(MISSING_TOKENS)}))"


def is_whitespace(text: str) -> str:
    """Check whether the text is empty after trimming.

    Most values start with visible ASCII, so a cheaper range comparison rules them out first.
    """
    return f"({text} NOT BETWEEN '!' AND '~' AND {trim(text)} = '')"


def is_blank(text: str) -> str:
    """Check whether the text is missing or contains only whitespace. Never evaluates to null."""
    return f"({is_missing(text)} OR {is_whitespace(text)})"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def present(value: str, data_type: str = "string") -> str:
    """Replace missing-value tokens (for strings) and non-finite values (for floats and doubles) with null."""
    if data_type == "string":
        return f"IF({value} IN ({sql_literals(MISSING_TOKENS)}), NULL, {value})"
    return finite_or_null(value) if data_type in ("float", "double") else value


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters regardless of locale, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def slug(text: str) -> str:
    """Lowercase the text's ASCII alphanumeric runs and join them with underscores. Null becomes ''."""
    return ascii_lower(f"concat_ws('_', regexp_extract_all({text}, '[A-Za-z0-9]+', 0))")


def slugify_feature_label(text: str) -> str:
    """Build a slug for use in a column name, or ``missing`` if the text is missing or has no ASCII alphanumerics."""
    return f"coalesce(nullif({slug(present(text))}, ''), 'missing')"


def normalize_country_code(code: str) -> str:
    """Trim and uppercase a country code for matching. Blank values become null."""
    return f"IF({is_blank(code)}, NULL, upper({trim(code)}))"


def name_key(name: str) -> str:
    """Trim and lowercase a name for matching. Blank values become null."""
    return f"IF({is_blank(name)}, NULL, lower({trim(name)}))"


def listing(array_expr: str) -> str:
    """Format a string array as a sorted, ``|``-delimited string for reports, skipping nulls."""
    return f"array_join(sort_array({array_expr}), '|')"
