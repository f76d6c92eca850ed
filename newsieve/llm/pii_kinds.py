"""PII recognizers: the pattern, validator and context words for each kind of personal data."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable
from dataclasses import dataclass

# Country codes of the Single Euro Payments Area (SEPA), keyed by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    `pattern` matches candidate spans. It must be RE2-compatible, as RE2 prefilters the texts.
    `before` and `after` are lookarounds, applied only when searching texts that pass the prefilter.
    `confirm` validates candidates, and those that pass get the base `score`. Words in `supporting`
    or `opposing` raise or lower that score when they appear near the span.
    """

    name: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting: str = ""
    opposing: str = ""
    before: str = ""
    after: str = ""


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(span: str) -> str:
    return "".join(filter(str.isdigit, span))


def _is_card(span: str) -> bool:
    return 12 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return True


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _build_iban_pattern() -> str:
    """Build a regex for any unspaced IBAN, or one in groups of four if its length is known."""
    patterns = ["[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"]
    for length, countries in _IBAN_LENGTHS.items():
        n_groups, remainder = divmod(length - 4, 4)
        last_group = f" ?[A-Z0-9]{{{remainder}}}" if remainder else ""
        codes = "|".join(countries.split())
        patterns.append(
            f"(?:{codes})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{n_groups}}}{last_group}"
        )
    return "|".join(patterns)


_NETWORK_WORDS = "ip ipv4 ipv6 address adresse dirección host server client login"
_PHONE_WORDS = (
    "phone tel telephone mobile cell call fax telefon téléphone teléfono móvil"
)
_REFERENCE_NUMBER_WORDS = "order invoice serial tracking isbn sku part ticket"
_TOKEN_BOUNDARIES = {"before": r"(?<![\w-])", "after": r"(?![\w-])"}

# These four base scores are high enough that opposing words can't push them below the default
# threshold. The lookbehinds don't affect results: they only prevent retries inside a failed match.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        0.85,
        supporting="email mail contact write reply courriel correo kontakt",
        opposing="npm pip git",
        before=r"(?:\G|(?<![A-Za-z0-9._%+-]))",
    ),
    PiiRecognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        _is_ipv4,
        0.7,
        supporting=_NETWORK_WORDS,
        opposing="version release build section chapter",
        before="(?<![0-9])",
    ),
    PiiRecognizer(
        "card",
        "[0-9](?:[ -]?[0-9])+",
        _is_card,
        0.75,
        supporting="card credit debit visa mastercard amex payment karte kreditkarte carte tarjeta",
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        _PHONE_WORDS,
        _REFERENCE_NUMBER_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "iban",
        _build_iban_pattern(),
        passes_mod_97,
        0.65,
        supporting="iban account bank transfer konto compte cuenta",
        opposing="serial tracking sku",
        **_TOKEN_BOUNDARIES,
    ),
    PiiRecognizer(
        "ipv6",
        "[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}",
        _is_ipv6,
        0.6,
        supporting=_NETWORK_WORDS,
        before=r"(?<![\w:])",
        after=r"(?!:?\w)",
    ),
    PiiRecognizer(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _is_social_security_number,
        0.4,
        supporting="ssn social security taxpayer",
        opposing=_REFERENCE_NUMBER_WORDS,
        **_TOKEN_BOUNDARIES,
    ),
    PiiRecognizer(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}",
        _is_phone,
        0.3,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
        **_TOKEN_BOUNDARIES,
    ),
)
