"""Checksum and range validators for identifiers. Each takes the raw string, including any separators."""

from __future__ import annotations

import re

_NON_DIGIT_PATTERN = re.compile("[^0-9]")


def extract_digits(written: str) -> list[int]:
    """Return the decimal digits in a string."""
    return [int(digit) for digit in _NON_DIGIT_PATTERN.sub("", written)]


def passes_luhn(written: str) -> bool:
    """Validate a payment card: with every second digit from the right doubled, the digit sum must end in zero."""
    digits = extract_digits(written)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(written: str) -> bool:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and require 1 modulo 97."""
    iban = written.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def passes_routing_check(written: str) -> bool:
    """Validate a US bank routing number: the digit sum with repeating weights 3, 7, 1 must be a multiple of 10."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(extract_digits(written), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def passes_mod_11(written: str) -> bool:
    """Validate an NHS number: the digit sum with weights 10 down to 1 must be a multiple of 11."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(extract_digits(written), range(10, 0, -1))
        )
        % 11
        == 0
    )


def is_ip_address(written: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") for octet in written.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def is_social_security_number(written: str) -> bool:
    """Return whether the area, group and serial numbers are in the valid ranges for a US SSN."""
    area, group, serial = re.split("[ -]", written)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )
