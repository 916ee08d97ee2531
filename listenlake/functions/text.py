"""Unicode-aware trimming, case folding and event keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Delimiter between the parts of a composite event key.
KEY_SEPARATOR = "\x1f"

_DOTLESS_I = "\N{LATIN SMALL LETTER DOTLESS I}"
_KELVIN = "\N{KELVIN SIGN}"
_CHEROKEE_CAPITALS = "".join(map(chr, range(0x13A0, 0x13F6)))
# Lowercase letters that are unchanged by an upper/lower round trip but case-fold to another letter.
_CASEFOLD_EXCEPTIONS = "\N{GREEK SMALL LETTER FINAL SIGMA}" + _CHEROKEE_CAPITALS.lower()


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def casefold(text: Column) -> Column:
    """Apply full Unicode case folding, so that ``Straße`` equals ``STRASSE``.

    An upper/lower round trip expands ß and ligatures just as case folding does. It would also
    map the dotless i to i, so that letter is temporarily replaced with the Kelvin sign, which
    cannot occur in lowercased text.
    """
    lowered = F.lower(text)
    expanded = F.upper(F.replace(lowered, F.lit(_DOTLESS_I), F.lit(_KELVIN)))
    restored = F.lower(F.replace(expanded, F.lit(_KELVIN), F.lit(_DOTLESS_I)))
    folded = F.translate(
        restored, _CASEFOLD_EXCEPTIONS, _CASEFOLD_EXCEPTIONS.casefold()
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(folded)


def name_key(name: Column) -> Column:
    """Normalize a name for matching across sources. Null becomes an empty string."""
    return F.coalesce(strip(casefold(name)), F.lit(""))


def composite_key(*parts: Column) -> Column:
    """Concatenate parts into the SHA-256 input for an event key, treating nulls as empty."""
    return F.array_join(F.array(*parts), KEY_SEPARATOR, "")


def distinct_values(values: Column | str) -> Column:
    """Return the distinct non-null elements of an array."""
    return F.array_except(values, F.array(F.lit(None)))
