"""Scan for licence statements with ordered signature rules.

A text is compared as its words: A-Z lower-cased, with one space between words.
Every licence has signatures for its name, with and without a version, and each
name gives three rules: the machine-readable tag, the grant ("released under
the ...") and the bare name.  Passages of well-known licence texts are rules too.

Most texts hold no word that speaks of licences and are not looked at further.
The others are searched only for signatures whose keyword they contain.  Where
detections overlap, one that lies inside another of at least its priority is
dropped: "GPL version 3" leaves no separate "GPL", and a grant no separate name.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that are in no word, listed one by one: Java looks those up faster than ranges.
_SEPARATORS = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
#: Licences by name: (label, keyword that every match contains, name, versions).
NAMES = (
    ("agpl", "affero general public", r"(?:gnu )?affero general public licen[sc]e", "1 3"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "1 3"),
    ("lgpl", "lesser general public", r"(?:gnu )?lesser general public licen[sc]e", "2.1 3"),
    ("lgpl", "library general public", r"(?:gnu )?library general public licen[sc]e", "2"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2 2.1 3"),
    ("gpl", "gnu general public", r"gnu general public licen[sc]e", "1 2 3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1 2 3"),
    ("gfdl", "free documentation licen", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e", "1 1.1 2"),
    ("apache", "apache", r"apache(?= (?:version |v ?)?[12] )", "1.1 2"),
    ("mit", "mit licen", r"mit licen[sc]e", ""),
    ("mit", "expat licen", r"expat licen[sc]e", ""),
    ("mit", "x11 licen", r"x11 licen[sc]e", ""),
    ("mit-0", "no attribution", r"mit no attribution", ""),
    ("bsd-0-clause", "zero clause bsd", r"zero clause bsd(?: licen[sc]e)?", ""),
    ("bsd-2-clause", "bsd", r"(?:(?:2|two) clause bsd(?: licen[sc]e)?|(?:simplified|freebsd) bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?)", ""),
    ("bsd-3-clause", "bsd", r"(?:(?:3|three) clause bsd(?: licen[sc]e)?|(?:new|modified|revised) bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?)", ""),
    ("bsd-4-clause", "bsd", r"(?:(?:4|four) clause bsd(?: licen[sc]e)?|original bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?)", ""),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e", ""),
    ("isc", "isc licen", r"isc licen[sc]e", ""),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ""),
    ("libpng", "libpng licen", r"libpng licen[sc]e", "2"),
    ("boost", "boost software", r"boost software licen[sc]e", "1"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("wtfpl", "what the fuck you want", r"do what the fuck you want to public licen[sc]e", "2"),
    ("wtfpl", "wtfpl", r"wtfpl", "2"),
    ("beerware", "beer", r"beer ?ware licen[sc]e", ""),
    ("mpl", "mozilla public", r"mozilla public licen[sc]e", "1 1.1 2"),
    ("mpl", "mpl", r"mpl", "1.1 2"),
    ("epl", "eclipse public", r"eclipse public licen[sc]e", "1 2"),
    ("edl", "eclipse distribution", r"eclipse distribution licen[sc]e", "1"),
    ("cpl", "common public licen", r"common public licen[sc]e", "1"),
    ("cpal", "common public attribution", r"common public attribution licen[sc]e", "1"),
    ("ipl", "ibm public", r"ibm public licen[sc]e", "1"),
    ("cddl", "common development and distribution", r"common development and distribution licen[sc]e", "1 1.1"),
    ("cddl", "cddl", r"cddl", "1 1.1"),
    ("eupl", "european union public", r"european union public licen[sc]e", "1 1.1 1.2"),
    ("eupl", "eupl", r"eupl", "1.1 1.2"),
    ("cecill", "cecill", r"cecill(?: licen[sc]e)?", "1 1.1 2 2.1"),
    ("osl", "open software licen", r"open software licen[sc]e", "1 2 2.1 3"),
    ("afl", "academic free", r"academic free licen[sc]e", "1.1 1.2 2 2.1 3"),
    ("ecl", "educational community", r"educational community licen[sc]e", "1 2"),
    ("artistic", "artistic licen", r"artistic licen[sc]e", "1 2"),
    ("clarified-artistic", "clarified artistic", r"clarified artistic licen[sc]e", ""),
    ("psf", "python software foundation", r"python software foundation licen[sc]e", "2"),
    ("php", "php licen", r"php licen[sc]e", "3 3.01"),
    ("ruby", "ruby licen", r"ruby licen[sc]e", ""),
    ("openssl", "openssl licen", r"openssl licen[sc]e", ""),
    ("postgresql", "postgresql licen", r"postgresql licen[sc]e", ""),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e", ""),
    ("w3c", "w3c", r"w3c software(?: notice)?(?: and)? licen[sc]e", ""),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", ""),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e", ""),
    ("apsl", "apple public", r"apple public source licen[sc]e", "1 1.1 1.2 2"),
    ("qpl", "q public", r"q public licen[sc]e", "1"),
    ("npl", "netscape public", r"netscape public licen[sc]e", "1 1.1"),
    ("sun", "sun public", r"sun public licen[sc]e", "1"),
    ("zope", "zope public", r"zope public licen[sc]e", "1.1 2 2.1"),
    ("lppl", "latex project public", r"latex project public licen[sc]e", "1 1.1 1.2 1.3"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", "1 1.1"),
    ("ubuntu-font", "ubuntu font", r"ubuntu font licen[sc]e", "1"),
    ("bitstream-vera", "bitstream vera", r"bitstream vera(?: font)? licen[sc]e", ""),
    ("upl", "universal permissive", r"universal permissive licen[sc]e", "1"),
    ("mulan", "mulan", r"mulan permissive software licen[sc]e", "1 2"),
    ("bsl", "business source", r"business source licen[sc]e", "1 1.1"),
    ("sspl", "server side public", r"server side public licen[sc]e", "1"),
    ("elastic", "elastic licen", r"elastic licen[sc]e", "1 2"),
    ("odbl", "open database", r"open database licen[sc]e", "1"),
    ("odc-by", "open data commons attribution", r"open data commons attribution licen[sc]e", "1"),
    ("pddl", "public domain dedication", r"public domain dedication and licen[sc]e", "1"),
    ("cdla-permissive", "community data", r"community data licen[sc]e agreement permissive", "1 2"),
    ("cdla-sharing", "community data", r"community data licen[sc]e agreement sharing", "1"),
    ("ogl-uk", "open government", r"open government licen[sc]e", "1 2 3"),
    ("etalab", "etalab", r"etalab(?: open)? licen[sc]e", "1 2"),
    ("openrail", "openrail", r"(?:creativeml )?openrail(?: m| s)?(?: licen[sc]e)?", ""),
    ("cc0", "cc0", r"cc0", "1"),
    ("cc-by", "cc by", r"cc by", "1 2 2.5 3 4"),
    ("cc-by-sa", "cc by sa", r"cc by sa", "1 2 2.5 3 4"),
    ("cc-by-nd", "cc by nd", r"cc by nd", "1 2 2.5 3 4"),
    ("cc-by-nc", "cc by nc", r"cc by nc", "1 2 2.5 3 4"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", "1 2 2.5 3 4"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", "1 2 2.5 3 4"),
    ("cc-by", "creative commons", r"creative commons attribution", "1 2 2.5 3 4"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", "1 2 2.5 3 4"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?", "1 2 2.5 3 4"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", "1 2 2.5 3 4"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", "1 2 2.5 3 4"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?", "1 2 2.5 3 4"),
    ("cc0", "creative commons zero", r"creative commons zero", "1"),
)
#: Passages of licence texts: (label, keyword, passage).
TEXTS = (
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "provided as is", r"this software is provided as is without any express or implied warranty in no event will the authors"),
    ("boost", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", "released into the public domain", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|is in) the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "may not be", r"may not be (?:reproduced|copied|distributed) without (?:prior )?(?:written )?permission"),
)
#: A text without any of these has no detection.
SPEAKS_OF_LICENCES = ("licen", "gpl", "gfdl", "apache", "attribution", "bsd", "wtfpl", "cddl", "eupl", "cecill", "openrail",
                      "cc0", "commons", "permission", "redistribution", "warranty", "domain", "reserved")
#: Short names, which are parts of many other words: looked for as whole words.
SHORT_NAMES = ("cc by", "mpl")

_GRANT = (r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|shared|governed)(?: to you)? (?:under|by) "
          r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:a )?")

#: The phrases that are always reported, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


#: How telling a detection is: a tag, a passage of a licence, a grant, a bare name.
TAGGED, QUOTED, GRANTED, NAMED = 1.0, 0.9, 0.95, 0.75


class Rule(NamedTuple):
    """One regular expression over a text's words."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


def _whole_words(pattern: str) -> str:
    return rf"(?<![^ ])(?:{pattern})(?![^ ])"


def _version(number: str) -> tuple[str, str]:
    """What a version adds to a label and to a name."""
    major, _, minor = number.partition(".")
    after = f" {minor}" if minor else "(?: 0)?"
    return f"-{major}.{minor or 0}", rf"(?: licen[sc]e)?(?: version | v ?| |v){major}{after}(?! \d)"


def rules(names=NAMES, texts=TEXTS) -> list[Rule]:
    """All rules, those of each licence from the most to the least telling."""
    made = []
    for label, keyword, name, versions in names:
        for extra, more in [*map(_version, versions.split()), ("", "")]:
            made += [Rule(label + extra, keyword, _whole_words(f"spdx license identifier {name}{more}(?: only| or later)?"), 3, TAGGED),
                     Rule(label + extra, keyword, _whole_words(_GRANT + name + more), 2, GRANTED),
                     Rule(label + extra, keyword, _whole_words(name + more), 1, NAMED)]
    return [Rule(label, keyword, _whole_words(text), 3, QUOTED) for label, keyword, text in texts] + made


def words_of(text: Column) -> Column:
    """The text's words with one space between them."""
    capitals = "".join(map(chr, range(65, 91)))
    return F.trim(F.regexp_replace(F.translate(text, capitals, capitals.lower()), f"[{_SEPARATORS}]+", " "))


def speaks_of_licences(text: Column) -> Column:
    """False for texts in which no rule and no phrase can be found."""
    small = F.lower(text)
    short = "|".join(name.replace(" ", f"[{_SEPARATORS}]+") for name in SHORT_NAMES)
    whole = text.rlike(f"(?i)(?<![^{_SEPARATORS}])(?:{short})(?![^{_SEPARATORS}])")
    return (reduce(or_, (F.contains(small, F.lit(word)) for word in SPEAKS_OF_LICENCES))
            | reduce(or_, (F.contains(small, F.lit(name.split()[0])) for name in SHORT_NAMES)) & whole)


def _marked(words: Column, marked: Column) -> Column:
    """The numbers of the words for which ``marked`` is true."""
    return F.filter(F.transform(words, lambda w, i: F.when(marked(w), i)), lambda i: i.isNotNull())


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """(word, label) of every place where a phrase begins."""
    def places(phrase: str, label: str) -> Column:
        text = F.regexp_replace(words, rf"(?<![^ ])(?={phrase}(?![^ ]))", "\x01")
        return F.when(F.contains(words, F.lit(phrase)), F.transform(
            _marked(F.split(text, " "), lambda w: w.startswith("\x01")),
            lambda i: F.struct(i.cast("long").alias("word"), F.lit(label).alias("label"))))

    return F.flatten(F.filter(F.array(*[places(*p) for p in phrases.items()]), lambda found: found.isNotNull()))


def detections(words: Column, of: list[Rule]) -> Column:
    """(label, score, first, last) of all detections that stay, in the order of
    their first words."""
    by_keyword: dict[str, list[Rule]] = {}
    for rule in of:
        by_keyword.setdefault(rule.keyword, []).append(rule)
    table = F.from_json(F.lit(json.dumps([{"keyword": keyword, "rules": [r._asdict() for r in same]}
                                          for keyword, same in by_keyword.items()])),
                        "array<struct<keyword:string,rules:array<struct<label:string,pattern:string,priority:int,score:double>>>>")
    near = F.flatten(F.transform(F.filter(table, lambda k: F.contains(words, k["keyword"])), lambda k: k["rules"]))

    def found(rule: Column) -> Column:
        parts = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\x01$0\x02")), " ")
        firsts = _marked(parts, lambda w: w.startswith("\x01"))
        lasts = _marked(parts, lambda w: w.endswith("\x02"))
        # The fields in the order in which detections are judged: outer before inner ones.
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(
            first.alias("first"), (-last).alias("minus_last"), (-rule["priority"]).alias("minus_priority"),
            rule["label"].alias("label"), rule["score"].alias("score")))

    every = F.array_sort(F.flatten(F.transform(F.filter(near, lambda r: F.regexp_like(words, r["pattern"])), found)))
    none = F.array().cast("array<struct<label:string,score:double,first:int,last:int>>")
    # By priority: how far the detections of at least that priority reach so far.
    start = F.struct(none.alias("kept"), F.array(*[F.lit(-1)] * 4).alias("reach"))

    def judge(seen: Column, d: Column) -> Column:
        last, priority = -d["minus_last"], -d["minus_priority"]
        stays = last > F.get(seen["reach"], priority)
        one = F.struct(d["label"].alias("label"), d["score"].alias("score"), d["first"].alias("first"), last.alias("last"))
        return F.struct(
            F.when(stays, F.concat(seen["kept"], F.array(one))).otherwise(seen["kept"]).alias("kept"),
            F.transform(seen["reach"], lambda r, p: F.when(p <= priority, F.greatest(r, last)).otherwise(r)).alias("reach"))

    return F.aggregate(every, start, judge, lambda seen: seen["kept"])


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
         of: list[Rule] | None = None) -> DataFrame:
    """(key, n_words, phrases, detections) for each row of ``docs``.

    ``phrases`` has the first word and the label of every place of a fixed
    phrase; none of them is ever dropped.  ``detections`` has label, score,
    first and last word of what the rules found.  Words count from 0.  Null and
    empty texts have no words.  Repeated rows and null keys stay as they are."""
    phrases = PHRASES if phrases is None else phrases
    of = rules() if of is None else of
    # The lambda's argument keeps the words from being made again for each rule.
    found = F.get(F.transform(F.array(words_of(F.col(text))), lambda words: F.struct(
        phrase_places(words, phrases).alias("phrases"), detections(words, of).alias("detections"))), F.lit(0))
    return (docs.select(F.col(key), F.coalesce(F.regexp_count(text, F.lit(f"[^{_SEPARATORS}]+")), F.lit(0)).cast("long").alias("n_words"),
                        F.when(speaks_of_licences(F.col(text)), found).alias("found"))
                .select(key, "n_words",
                        F.coalesce("found.phrases", F.array()).alias("phrases"),
                        F.coalesce("found.detections", F.array()).alias("detections")))
