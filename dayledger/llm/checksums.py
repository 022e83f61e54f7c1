"""Checksum and format validators that reject false positives among pattern-matched identifiers."""

import ipaddress
import re


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate an IBAN's length and ISO 13616 mod-97 checksum."""
    iban = text.replace(" ", "")
    numeric_iban = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(numeric_iban) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Validate the checksum of a nine-digit US ABA routing number (weights 3, 7, 1, modulo 10)."""
    checksum = sum(
        weight * digit for weight, digit in zip((3, 7, 1) * 3, extract_digits(text))
    )
    return checksum > 0 and checksum % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Check that no SSN group is zero and the area number is neither 666 nor above 899."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_international_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Validate an IPv6 address of at least three groups; shorter forms are common in source code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall("[^:]+", text)) >= 3
