"""Finds licenses in texts by ordered signature rules.

Rules are regular expressions over a text's words, one blank between each two. A rule
only runs on texts that have its keyword. Where detections overlap, one that lies
within another of the same or a higher priority is suppressed, so "GNU General Public
License version 3" doesn't report a plain GPL as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticktide.llm.common import alnum_words, map_rows, utf8

# License families: label, name as words, keyword, versions that exist.
FAMILIES = [
    ("gpl", r"(?:gnu )?(?:general public license|gpl)", "gpl|general", "1 2 3"),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
     "lgpl|lesser|library", "2 2.1 3"),
    ("agpl", r"(?:gnu )?(?:affero general public license|agpl)", "agpl|affero", "1 3"),
    ("gfdl", r"(?:gnu )?(?:free documentation license|gfdl)", "gfdl|documentation", "1.1 1.2 1.3"),
    ("apache", r"apache (?:software )?license", "apache", "1.0 1.1 2.0"),
    ("mpl", r"(?:mozilla public license|mpl)", "mozilla|mpl", "1.0 1.1 2.0"),
    ("epl", r"(?:eclipse public license|epl)", "eclipse|epl", "1.0 2.0"),
    ("cddl", r"(?:common development and distribution license|cddl)", "distribution|cddl",
     "1.0 1.1"),
    ("eupl", r"(?:european union public licen[cs]e|eupl)", "european|eupl", "1.0 1.1 1.2"),
    ("osl", r"open software license", "software", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", r"academic free license", "academic", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", r"artistic license", "artistic", "1.0 2.0"),
    ("bsl", r"boost software license", "boost", "1.0"),
    ("cecill", r"cecill(?: free software license)?", "cecill", "1.0 1.1 2.0 2.1"),
    ("ofl", r"(?:sil )?open font license", "font", "1.0 1.1"),
    ("cpl", r"common public license", "common", "1.0"),
    ("python", r"python (?:software foundation )?license", "python", "2 2.0"),
    ("zpl", r"zope public license", "zope", "1.1 2.0 2.1"),
    ("cc-by", r"(?:cc by|creative commons attribution)", "cc|creative", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", r"(?:cc by sa|creative commons attribution share ?alike)", "cc|creative",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", r"(?:cc by nc|creative commons attribution non ?commercial)", "cc|creative",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", r"(?:cc by nd|creative commons attribution no ?deriv\w*)", "cc|creative",
     "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)",
     "cc|creative", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv\w*)",
     "cc|creative", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)", "cc0|cc|creative", "1.0"),
]
# Licenses without versions: label, words, keyword.
PLAIN = [
    ("mit", r"(?:mit|expat) license", "mit|expat"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy",
     "hereby"),
    ("bsd", r"bsd (?:style )?license", "bsd"),
    ("bsd-2-clause", r"(?:bsd 2 clause|(?:simplified|2 clause) bsd)(?: license)?", "bsd"),
    ("bsd-3-clause", r"(?:bsd 3 clause|(?:new|modified|revised|3 clause) bsd)(?: license)?", "bsd"),
    ("bsd", r"redistribution and use in source and binary forms", "redistribution"),
    ("isc", r"isc license", "isc"),
    ("postgresql", r"postgresql license", "postgresql"),
    ("ncsa", r"(?:university of illinois )?ncsa open source license", "ncsa"),
    ("creative-commons", r"creative commons license", "creative"),
    ("zlib", r"zlib(?: libpng)? license", "zlib"),
    ("unlicense", r"(?:the unlicense|free and unencumbered software released into the public domain)",
     "unlicense|unencumbered"),
    ("public-domain", r"(?:in|into|to) the public domain", "domain"),
    ("wtfpl", r"(?:wtfpl|do what the fuck you want to public license)", "wtfpl|fuck"),
    ("proprietary", r"all rights reserved", "reserved"),
]
# Sentences that stand in the license texts themselves: label, words, keyword.
TEXTS = [
    ("mit", r"this permission notice shall be included in all copies or substantial portions of the software",
     "substantial"),
    ("isc", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or "
     r"without fee is hereby granted", "hereby"),
    ("bsd-3-clause", r"neither the names? of (?:\S+ ){1,20}?(?:may|nor) (?:\S+ ){0,9}?be used to endorse or "
     r"promote products derived from this software", "endorse"),
    ("zlib", r"altered source versions must be plainly marked as such", "altered"),
    ("bsl-1.0", r"obtaining a copy of the software and accompanying documentation covered by this license",
     "accompanying"),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "redistribute"),
    ("ofl", r"the font software may be sold as part of a larger software package", "font"),
    ("cc0", r"dedicated (?:the|this) work to the public domain by waiving all", "waiving"),
]
# Pages about one license: label, address as words, keyword.
LINKS = [
    ("apache-2.0", r"apache org licenses license 2 0", "apache"),
    ("gpl-3", r"gnu org licenses gpl 3 0", "gnu"),
    ("gpl-2", r"gnu org licenses (?:old licenses )?gpl 2 0", "gnu"),
    ("gpl", r"gnu org (?:licenses|copyleft) gpl", "gnu"),
    ("lgpl-3", r"gnu org licenses lgpl 3 0", "gnu"),
    ("lgpl-2.1", r"gnu org licenses (?:old licenses )?lgpl 2 1", "gnu"),
    ("lgpl", r"gnu org (?:licenses|copyleft) (?:lgpl|lesser)", "gnu"),
    ("agpl-3", r"gnu org licenses agpl 3 0", "gnu"),
    ("agpl", r"gnu org licenses agpl", "gnu"),
    ("gfdl", r"gnu org (?:licenses|copyleft) fdl", "gnu"),
    ("mpl-2.0", r"mozilla org (?:en us )?mpl 2 0", "mozilla"),
    ("epl-1.0", r"eclipse org (?:org )?(?:legal )?epl v10", "eclipse"),
    ("epl-2.0", r"eclipse org (?:org )?(?:legal )?epl (?:2 0|v20)", "eclipse"),
    ("bsl-1.0", r"boost org license 1 0", "boost"),
    ("ofl", r"(?:scripts sil org ofl|openfontlicense org)", "sil|openfontlicense"),
    ("unlicense", r"unlicense org", "unlicense"),
    ("wtfpl", r"wtfpl net", "wtfpl"),
    ("cc0-1.0", r"creativecommons org publicdomain zero 1 0", "creativecommons"),
    ("public-domain", r"creativecommons org publicdomain mark", "creativecommons"),
]
# What comes before a short identifier such as MIT or GPL-3.0-or-later, and its keywords.
_IDENTIFIED = r"(?:spdx license identifier|(?:opensource|spdx|choosealicense) (?:org|com) licenses?) "
_IDENTIFIERS = "spdx|opensource|choosealicense"
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
                "mit license": "mit"}
_GRANT = r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?"


@dataclass(frozen=True)
class Rule:
    """A signature; ``keywords`` are words of which a text must have one."""

    label: str
    pattern: re.Pattern[bytes]
    keywords: frozenset[bytes]
    priority: int


def _rule(label: str, pattern: str, keywords: str, priority: int) -> Rule:
    pattern = pattern.replace("license", "licen[cs]e")
    return Rule(label, re.compile(rf"(?<= ){pattern}(?= )".encode()),
                frozenset(keywords.encode().split(b"|")), priority)


def signature_rules() -> list[Rule]:
    """All rules, highest priority first.

    4: the grant of a version, or an identifier or link meant for machines; 3: a version, or a
    sentence of the license itself; 2: a grant; 1: a name.
    """
    rules = [_rule(*link, 4) for link in LINKS] + [_rule(*text, 3) for text in TEXTS]
    # Written like this, the license is meant and not the web server.
    rules.append(_rule("apache-2.0", r"apache 2 0(?: license)?", "apache", 3))
    for label, name, keywords, versions in FAMILIES:
        for version in versions.split():
            number = re.sub(r" 0$", "(?: 0)?", version.replace(".", " "))
            words = rf"{name}(?: (?:license )?(?:version |v ?)?|v?){number}"
            # A version joined to the name makes one word with it, such as gplv2 or gpl2.
            first = version.split(".")[0]
            joined = "|".join(k + v for k in keywords.split("|") for v in ("", "v" + first, first))
            short = label.replace("-", " ")
            before = rf"version {number} of (?:the )?{name}"
            # The notice for a program's files names the version after the publisher.
            notice = rf"{name} as published by the free software foundation (?:either )?version {number}"
            rules += [_rule(f"{label}-{version}", _GRANT + words, joined, 4),
                      _rule(f"{label}-{version}", _IDENTIFIED + rf"{short} {number}", _IDENTIFIERS, 4),
                      _rule(f"{label}-{version}", words, joined, 3),
                      _rule(f"{label}-{version}", before, keywords, 3)]
            if "gnu" in name:
                rules.append(_rule(f"{label}-{version}", notice, "foundation", 4))
            if label.startswith("cc-"):
                link = rf"creativecommons org licenses {short.removeprefix('cc ')} {number}"
                rules.append(_rule(f"{label}-{version}", link, "creativecommons", 4))
    for label, name, keywords in [*[f[:3] for f in FAMILIES], *PLAIN]:
        rules += [_rule(label, _GRANT + name, keywords, 2), _rule(label, name, keywords, 1)]
    for label in dict.fromkeys(row[0] for row in [*FAMILIES, *PLAIN]):
        rules.append(_rule(label, _IDENTIFIED + label.replace("-", " "), _IDENTIFIERS, 4))
    return sorted(rules, key=lambda r: -r.priority)


def detect(words: list[bytes], rules: Sequence[Rule]) -> list[tuple[int, int, Rule]]:
    """Detections left after suppression: first and last byte in the joined words, and rule."""
    have = set(words)
    due = [r for r in rules if not r.keywords.isdisjoint(have)]
    if not due:
        return []
    text = b" " + b" ".join(words) + b" "
    found = [(m.start(), m.end(), r) for r in due for m in r.pattern.finditer(text)]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    kept: list[tuple[int, int, Rule]] = []
    # Bounds of the kept detections that lie within no other; both lists rise.
    starts: list[int] = []
    ends: list[int] = []
    for first, last, rule in found:
        before = bisect_right(starts, first)
        if before and ends[before - 1] >= last:
            continue
        kept.append((first, last, rule))
        within = slice(bisect_left(starts, first), bisect_right(ends, last))
        starts[within], ends[within] = [first], [last]
    return kept


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after another: number of its first word, label."""
    have, text, out = set(words), b"", []
    for phrase, label in phrases.items():
        wanted = phrase.encode()
        if have.issuperset(wanted.split()):
            text = text or b" " + b" ".join(words) + b" "
            at = text.find(b" " + wanted + b" ")
            counted = place = 0
            while at >= 0:
                place += text.count(b" ", counted, at)
                counted = at
                out.append((place, label))
                at = text.find(b" " + wanted + b" ", at + 1)
    return out


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licenses named in each whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. ``phrases`` (by default ``BASE_PHRASES``) are counted at every place, even
    where a longer signature covers them. ``score`` says how telling the best signature
    is: 0 for none, 1 for the grant of a certain version. Null texts count as empty.
    """
    phrases = BASE_PHRASES if phrases is None else phrases
    rules = signature_rules()

    def scan(doc_id: object, text: bytes | None) -> tuple:
        words = alnum_words(text)
        places = phrase_places(words, phrases)
        kept = detect(words, rules)
        base = {label for _, label in places}
        at = [place for place, _ in places]
        best = max([r.priority for _, _, r in kept], default=1 if base else 0)
        return (doc_id, len(words), len(at), min(at, default=None), max(at, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | {r.label for _, _, r in kept})),
                best / 4)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", utf8("text")), scan, (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"))
