"""License names where a text says that something is under a license.

Only names that follow such a saying count: "under the terms of the", or a
field as in "license: MIT".  A name is read whole with its version, so GPL 2 is
never taken for GPL 3.  Without a version, the family alone is reported.
"""

from __future__ import annotations

import re

from follownet.llm.contamination import words_of

LICENSE = r"(?: (?:public |software |open source )?licen[sc]es?)"
VERSION = r"(?:(?: version| ver| v)? ?v?(?P<version>\d)(?: (?P<minor>\d))?\b)"
BEFORE = r"(?:(?:version |v)(?P<first>\d)(?: (?P<first_minor>\d))? of the )?"  # version 3 of the ...
GNU = rf"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?{VERSION}?"
COMMONS = rf"{LICENSE}?{VERSION}?"

#: What follows the saying, by license family, as lower-case words parted by single spaces.
NAMES = {
    "AGPL": rf"{BEFORE}(?:gnu )?(?:agpl|affero general public licen[sc]e){GNU}",
    "LGPL": rf"{BEFORE}(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[sc]e){GNU}",
    "GPL": rf"{BEFORE}(?:gnu )?(?:gpl|general public licen[sc]e){GNU}",
    "Apache": rf"{BEFORE}(?:apache(?: software)?(?: licen[sc]e)?{VERSION}|apache(?: software)? licen[sc]e)",
    "MPL": rf"{BEFORE}(?:mpl|mozilla public licen[sc]e)(?: mpl)?{VERSION}?",
    "CC-BY-NC-SA": rf"(?:cc by nc sa|(?:creative commons|cc) attribution non ?commercial share ?alike){COMMONS}",
    "CC-BY-NC-ND": rf"(?:cc by nc nd|(?:creative commons|cc) attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?){COMMONS}",
    "CC-BY-NC": rf"(?:cc by nc|(?:creative commons|cc) attribution non ?commercial){COMMONS}",
    "CC-BY-SA": rf"(?:cc by sa|(?:creative commons|cc) attribution share ?alike){COMMONS}",
    "CC-BY-ND": rf"(?:cc by nd|(?:creative commons|cc) attribution no ?deriv(?:ative)?s?(?: works)?){COMMONS}",
    "CC-BY": rf"(?:cc by|(?:creative commons|cc) attribution){COMMONS}",
    "CC0": r"(?:cc0|creative commons (?:zero|cc0))",
    "MIT": rf"(?:mit|expat|mit (?:expat|x11)){LICENSE}",
    "ISC": rf"isc{LICENSE}",
    "BSD": rf"(?:(?:new|modified|simplified|revised|original) )?(?:(?:[0234]|two|three|four) clause )?bsd(?: style)?(?: (?:[0234]|two|three|four) clause)?{LICENSE}",
}
#: Names that are also words or institutions; alone they count only where nothing else can be meant.
SHORT = {"MIT": r"(?:mit|expat)", "ISC": r"isc", "BSD": r"(?:(?:[0234]|two|three) clause )?bsd"}
FAMILIES = {family: re.compile(rf"{name}\b".encode()) for family, name in NAMES.items()}
SHORT_FAMILIES = {family: re.compile(rf"{name}\b".encode()) for family, name in SHORT.items()}

ARTICLE = rb"(?:(?:the|an?|either|both|any)(?: of)? )*"
TERMS = ARTICLE + rb"(?:(?:same )?(?:terms|conditions)(?: and conditions)? of " + ARTICLE + rb")?"
#: Ways to say it; the last one opens the full text of a Creative Commons license.
SAYINGS = [re.compile(rb"under " + TERMS), re.compile(rb"subject to " + TERMS), re.compile(rb"terms and conditions of this (?=creative commons)")]
SAID = re.compile(rb"(?:licen[sc]ed|released|distributed|published|available|provided|offered|shared) $")
ALSO = re.compile(rb" (?:and or|and|or) (?:under )?" + ARTICLE)
#: "License: MIT", a package's classifier, or a heading with the name below it.
FIELD = re.compile(r"""licen[sc]e(?:-identifier)?(?:["']?[ \t]*[:=]+[ \t]*(?:osi approved ::)?|[ \t]*(?<=\#[ \t]license)\s*\n\s*)""", re.IGNORECASE)
#: Places where the full text of a license speaks of another one: what stands before the saying, and after it.
ASIDE_BEFORE = re.compile(rb"(?:combine any covered work with a work licensed|public licenses is dedicated to the public domain|contained in the site) $")
ASIDE_AFTER = re.compile(rb"gnu gpl with none of the additional permissions")


def names_at(words: bytes, at: int, short: bool) -> set[str]:
    """The licenses named from ``at`` on, parted by "and" or "or"."""
    found: set[str] = set()
    while True:
        for family, pattern in [*FAMILIES.items(), *(SHORT_FAMILIES.items() if short else ())]:
            if match := pattern.match(words, at):
                break
        else:
            return found
        parts = match.groupdict()
        major, minor = parts.get("version"), parts.get("minor")
        if not major:
            major, minor = parts.get("first"), parts.get("first_minor")
        found.add(f"{family}-{major.decode()}.{(minor or b'0').decode()}" if major else "CC0-1.0" if family == "CC0" else family)
        following = ALSO.match(words, match.end())
        if not following:
            return found
        at = following.end()


def named_licenses(text: str | None, words: list[bytes]) -> set[str]:
    """The licenses that ``text``, whose words are ``words``, says something is under."""
    found: set[str] = set()
    joined = b" ".join(words)
    for saying in SAYINGS:
        for match in saying.finditer(joined):
            before = joined[max(0, match.start() - 80) : match.start()]
            if not ASIDE_BEFORE.search(before) and not ASIDE_AFTER.match(joined, match.end()):
                found |= names_at(joined, match.end(), bool(SAID.search(before)))
    for match in FIELD.finditer(text or ""):
        line = text[match.end() : match.end() + 200].split("\n", 1)[0]
        found |= names_at(b" ".join(words_of(line)), 0, True)
    return found
