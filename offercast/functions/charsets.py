"""Strict validation and decoding of raw text, with no charset detection or character replacement."""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import decode, is_valid_utf8, lit, translate

from offercast.errors import InputError

UTF_8 = "utf-8"


@dataclass(frozen=True)
class Charset:
    """UTF-8 or a single-byte extension of ASCII.

    For single-byte charsets, `upper_half` holds the characters of bytes 128-255 (None if undefined).
    """

    name: str
    upper_half: tuple[str | None, ...] = ()

    @classmethod
    def named(cls, name: str) -> "Charset":
        """Any usual spelling will do, as in ISO-8859-1, latin1, windows-1252 or cp850."""
        try:
            if (codec_name := codecs.lookup(name).name) in (UTF_8, "utf-8-sig"):
                return cls(UTF_8)
            "a".encode(codec_name)
        except LookupError:
            raise InputError(f"there is no character set {name}") from None
        decoding_table = [_decode_byte(codec_name, byte) for byte in range(256)]
        if "" in decoding_table or decoding_table[:128] != [*map(chr, range(128))]:
            raise InputError(
                f"{name} is neither UTF-8 nor a one-byte extension of ASCII"
            )
        return cls(codec_name, tuple(decoding_table[128:]))

    def is_valid(self, raw: Column) -> Column:
        if self.name == UTF_8:
            return is_valid_utf8(raw)
        undefined = "".join(
            chr(n) for n, char in enumerate(self.upper_half, 128) if char is None
        )
        return ~_decode_latin1(raw).rlike(f"[{undefined}]") if undefined else lit(True)

    def decoded(self, raw: Column) -> Column:
        """Decode `raw`, assuming its bytes are valid in this charset."""
        if self.name == UTF_8:
            return raw
        char_map = {
            chr(n): c
            for n, c in enumerate(self.upper_half, 128)
            if c not in (None, chr(n))
        }
        text = _decode_latin1(raw)
        return (
            translate(text, "".join(char_map), "".join(char_map.values()))
            if char_map
            else text
        )


def _decode_byte(charset: str, byte: int) -> str | None:
    """Decode one byte. Return None if it is undefined, or "" if it starts a multibyte sequence."""
    try:
        return codecs.getincrementaldecoder(charset)().decode(bytes([byte]))
    except UnicodeError:
        return None


def _decode_latin1(raw: Column) -> Column:
    return decode(raw.cast("binary"), "ISO-8859-1")
