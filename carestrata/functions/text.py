"""SQL expression builders for decoding and cleaning strings."""

from __future__ import annotations

import re
from collections.abc import Iterable

from carestrata.functions.sql import literal

# Patterns for one percent-encoded, well-formed UTF-8 character (RFC 3629, section 4).
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_ESCAPED_CHARACTER = "|".join(
    [
        "%[0-7][0-9A-F]",
        f"%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}",
        f"%(?:E0%[AB]|ED%[89]|E[1-9ABCEF]%[89AB])[0-9A-F]{_CONTINUATION_BYTE}",
        f"%(?:F0%[9AB]|F[1-3]%[89AB]|F4%8)[0-9A-F]{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}",
    ]
)
_UP_TO_INVALID_ESCAPE = rf"(?i)\G((?:[^%]++|{_ESCAPED_CHARACTER})*+)%"
_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"


def percent_decode(text: str) -> str:
    """Percent-decode a URL path segment. Unlike form decoding, this preserves '+' and malformed escapes."""
    sanitized = f"regexp_replace({text}, {literal(_UP_TO_INVALID_ESCAPE)}, '$1%25')"
    return f"url_decode(replace({sanitized}, '+', '%2B'))"


def decode_base64(text: str) -> str:
    """Decode standard padded base64 to bytes, returning null for any other input."""
    return f"if(octet_length({text}) % 4 = 0 AND {text} RLIKE {literal(_BASE64)}, unbase64({text}), NULL)"


def decode_utf8(data: str) -> str:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return f"try_validate_utf8(string({data}))"


def strip_trailing_tag(text: str, tags: Iterable[str]) -> str:
    """Remove one trailing parenthesized tag, as in "Asthma (disorder)"."""
    pattern = rf" \((?:{'|'.join(map(re.escape, tags))})\)\z"
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def sha256(text: str) -> str:
    """Return the lowercase hex SHA-256 digest of the string's UTF-8 bytes."""
    return f"sha2({text}, 256)"
