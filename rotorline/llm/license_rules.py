"""License detection signatures, in priority order."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files


@dataclass(frozen=True)
class Signature:
    """A regular expression over lowercase words, and a ``keyword`` that every match contains."""

    label: str
    keyword: str
    pattern: str
    confidence: float

    @classmethod
    def of(cls, label: str, shorthand: str, confidence: float) -> "Signature":
        """Parse a signature from the shorthand described in ``license_signatures.txt``."""
        (keyword,) = re.findall(r"<(\w+)>", shorthand)
        expansions = {"<": "", ">": "", "~": "licen[cs]e", "@": "(version |ver |v |v)?"}
        return cls(
            label, keyword, shorthand.translate(str.maketrans(expansions)), confidence
        )


# Exact matches for the three most common license names.
BASE_SIGNATURES = (
    Signature.of("mit", "<mit> license", 0.7),
    Signature.of("apache", "<apache> license", 0.7),
    Signature.of("gpl", "<general> public license", 0.7),
)

# Full-name pattern and versions of each GNU license.
_GNU_LICENSES = {
    "agpl": ("<affero> general public ~", ("1.0", "3.0")),
    "lgpl": ("(lesser|library) <general> public ~", ("2.1", "2.0", "3.0")),
    "gpl": ("<general> public ~", ("1.0", "2.0", "3.0")),
    "gfdl": ("free <documentation> ~", ("1.1", "1.2", "1.3")),
}

# Creative Commons: full-name patterns of the terms, their combinations, and the versions.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_KINDS = ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


@cache
def signatures() -> tuple[Signature, ...]:
    """Return all signatures in priority order: descending confidence, then definition order."""
    all_signatures = (
        *BASE_SIGNATURES,
        *_load_signatures(),
        *_generate_gnu_signatures(),
        *_generate_cc_signatures(),
    )
    return tuple(sorted(all_signatures, key=lambda signature: -signature.confidence))


def _load_signatures() -> Iterator[Signature]:
    confidence = 0.0
    resource = files(__package__).joinpath("license_signatures.txt")
    for line in resource.read_text("utf-8").splitlines():
        if line.startswith("["):
            confidence = float(line.strip("[]"))
        elif line and not line.startswith("#"):
            yield Signature.of(*line.split(maxsplit=1), confidence)


def _generate_gnu_signatures() -> Iterator[Signature]:
    publisher = "( as published by the free software foundation)?( either)?"
    suffix_patterns = {
        "-or-later": "( of the ~)? or( at your option)?( any)? later( version)?",
        "": "",
    }
    for short_name, (full_name, versions) in _GNU_LICENSES.items():
        for version in versions:
            major, minor = version.split(".")
            minor_pattern = "( 0)?" if minor == "0" else f" {minor}"
            variants = (
                f"(gnu )?{full_name}( {short_name})?{publisher} @{major}{minor_pattern}",
                f"(gnu )?<{short_name}> @{major}{minor_pattern}",
                f"(gnu )?<{short_name}v{major}>{minor_pattern}",
            )
            for suffix, suffix_pattern in suffix_patterns.items():
                for variant in variants:
                    yield Signature.of(
                        f"{short_name}-{version}{suffix}", variant + suffix_pattern, 0.9
                    )


def _generate_cc_signatures() -> Iterator[Signature]:
    for kind in _CC_KINDS:
        terms = kind.split("-")
        variants = (
            f"<cc> {' '.join(terms)}",
            f"creative <commons> {' '.join(map(_CC_TERMS.get, terms))}",
            f"<creativecommons> org licenses {' '.join(terms)}",
        )
        for variant in variants:
            yield Signature.of(f"cc-{kind}", variant, 0.7)
            for version in _CC_VERSIONS:
                versioned = f"{variant} @{version.replace('.', ' ')}"
                yield Signature.of(f"cc-{kind}-{version}", versioned, 0.9)
