"""Detect personally identifiable information (PII) in text using Spark's built-in regex functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match

# Common given names by script and gender. Pass longer lists to improve recall.
GivenNames = Mapping[tuple[str, str], Sequence[str]]
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David Felix George Hans Jacques James Javier John Joseph Juan "
        "Klaus Louis Lucas Manuel Matthew Michael Miguel Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics in English, German, French and Spanish, and the keywords that precede a secret.
_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
_SECRET_LABELS = "password|passwd|secret|token|api_key|apikey"

# Prefixes of common access key formats: alphanumeric keys, keys containing hyphens or underscores, and JWTs.
_PLAIN_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|hf_|[rs]k_(?:live|test)_|sk-)"
_DASHED_KEY_PREFIX = "(?:AIza|github_pat_|glpat-|sk-[a-z]{3,8}-|xox[abprs]-)"
_JWT_PREFIX = "eyJ"
ACCESS_KEY_PREFIX = f"(?:{_DASHED_KEY_PREFIX}|{_PLAIN_KEY_PREFIX}|{_JWT_PREFIX})"
_ACCESS_KEY_PATTERNS = (
    _PLAIN_KEY_PREFIX + "[A-Za-z0-9]{16,255}",
    _DASHED_KEY_PREFIX + r"(?=[a-z_-]{0,20}[A-Z0-9])[\w-]{20,255}",
    _JWT_PREFIX + r"[\w-]{8,2048}+(?:\.[\w-]{8,}+){2}",
)

# Country codes supported for international bank account number (IBAN) detection.
_IBAN_COUNTRIES = (
    "AD|AE|AL|AT|BA|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GI|GR|HR|HU|IE|IL|IS|IT|LI|LT|LU|LV|MC|MD|ME|MK|MT|NL|NO|PL|PT|"
    "RO|RS|SA|SE|SI|SK|SM|TR|UA"
)
_IBAN = (
    f"(?=[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11}})(?:{_IBAN_COUNTRIES})[0-9]{{2}} ?[A-Z0-9]{{4}}"
    "(?:(?: ?(?![A-Z]{4})[A-Z0-9]{4}){2,6}(?: ?[0-9][A-Z0-9]{0,2})?| ?[0-9]{4} ?[0-9]{3})"
)

# Global, private and link-local addresses, in full or zero-compressed notation.
_HEXTET = "(?::[0-9a-f]{1,4})"
_IPV6 = f"(?i:(?:[23][0-9a-f]{{3}}|f[cd][0-9a-f]{{2}}|fe80)(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}}))"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
)

# Entity kinds identifiable by format alone. The first matching pattern takes precedence. Card numbers are not
# validated by issuer or check digit, since store cards and mistyped numbers are still PII.
_PATTERNS_BY_KIND = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ip_address": rf"(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
    "ipv6_address": _IPV6,
    "mac_address": "[0-9a-fA-F]{2}(?:(?::[0-9a-fA-F]{2}){5}|(?![0-9-]{15})(?:-[0-9a-fA-F]{2}){5})",
    "bank_account": _IBAN,
    "card": "[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
    "national_id": "[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": _NORTH_AMERICAN_PHONE + r"|\+[1-9](?:[ .-]?[0-9]){7,14}",
    "access_key": "|".join(_ACCESS_KEY_PATTERNS),
}
# The first lookbehind is only an optimization: it rejects most positions before the second is evaluated.
_SECRET = rf"""(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_LABELS})["']? ?[=:] ?["']?)[^\s"']{{5,}}[\p{{L}}\p{{N}}]"""
_NAME = r"(?:\p{Lu}')?\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"

NAME_KINDS = ("given_name", "surname")
NUMBER_KINDS = ("card", "national_id", "phone")
CODE_KINDS = ("bank_account", "mac_address")
CASE_INSENSITIVE_KINDS = ("email", "ipv6_address", *CODE_KINDS, *NAME_KINDS)


def _flatten_given_names(given_names: GivenNames) -> list[str]:
    return [name for names in given_names.values() for name in names]


def extract_person_names(text: Column, given_names: GivenNames) -> Column:
    """Extract the distinct words of person names in `text`, in both their original case and uppercase.

    A name either follows a title or starts with a known given name followed by a capitalized word.
    """
    given_name = (
        "(?:"
        + "|".join(rf"\Q{name}\E" for name in _flatten_given_names(given_names))
        + ")"
    )
    prefix = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLES})\.? |(?={given_name} \p{{Lu}}))(?!(?:{_TITLES}){_END})"
    pattern = (
        rf"{prefix}((?:{given_name} (?={given_name} ))?{_NAME}(?: {_NAME})?){_END}"
    )
    matches = F.regexp_extract_all(text, F.lit(pattern), 1)
    variants = F.transform(
        matches, lambda name: F.split(F.concat_ws(" ", name, F.upper(name)), " ")
    )
    return F.array_distinct(F.flatten(variants))


def mention_pattern(names: Column) -> Column:
    """Build a regex matching all PII mentions in a text. The extracted `names` match anywhere, even on their own."""
    # Sort descending so that a compound name is tried before any shorter name that is its prefix.
    branches = F.concat_ws(
        "|",
        F.lit("|".join([*_PATTERNS_BY_KIND.values(), _SECRET])),
        F.sort_array(names, asc=False),
    )
    return F.concat(F.lit(f"{_START}(?:"), branches, F.lit(f"){_END}"))


def classify_mention(
    mention: Column, is_name: Column, given_names: GivenNames
) -> Column:
    """Return the entity kind of a mention."""
    is_given_name = is_name & F.lower(mention).isin(
        [name.lower() for name in _flatten_given_names(given_names)]
    )
    pattern_cases = [
        (mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _PATTERNS_BY_KIND.items()
    ]
    return first_match(
        [*pattern_cases, (is_given_name, "given_name"), (is_name, "surname")], "secret"
    )


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from `text`."""
    return F.regexp_replace(text, "[^0-9]", "")


def _expand_ipv6(ipv6_address: Column) -> Column:
    """Expand an IPv6 address to its 32 hex digits, without separators."""
    groups = F.split(ipv6_address, ":")
    zeros = F.repeat(F.lit("0000"), 9 - F.size(groups))
    padded = F.transform(
        groups,
        lambda group: F.when(group == "", zeros).otherwise(F.lpad(group, 4, "0")),
    )
    return F.array_join(padded, "")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form, ignoring case, separators or phone country code depending on its `kind`."""
    cases = [
        (
            kind.isin(*NUMBER_KINDS),
            extract_digits(F.regexp_replace(mention, r"^\+(?:[17]|[0-9]{2})", "")),
        ),
        (kind.isin(*CODE_KINDS), F.translate(F.lower(mention), " :-", "")),
        (kind == "ipv6_address", _expand_ipv6(F.lower(mention))),
        (kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(mention)),
    ]
    return first_match(cases, mention)
