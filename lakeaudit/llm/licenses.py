"""License detection with ordered signature rules.

Each rule is a regular expression over a text's words with a label, a priority
and a keyword.  Only texts that mention a licence at all are examined, and a
rule only runs on texts that hold its keyword.  Where detections overlap, one
that lies inside another gives way unless it has the higher priority.
Everything is a column expression on the document's own row.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, wherever their words stand side by side.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# A version after a name or joined to it: "version 3", "v3", "3"; gplv3, gpl3.
_V = "(?: ?version| ?v)? ?"
# What can stand between the full name of a GNU licence and its version.
_BY_FSF = "(?: [al]?gpl)?(?: as published by the free software foundation(?: either)?)?"

# Names of licences: label, a keyword that every spelling holds, word pattern.
# Where a name has a version, the longer match with it wins over the bare name.
NAMES = [
    ("apache-2.0", "apache", f"apache(?: software)? licen[cs]e{_V}2(?: 0)?"),
    ("apache-1.1", "apache", f"apache(?: software)? licen[cs]e{_V}1 1"),
    ("apache", "apache", "apache(?: software)? licen[cs]ed?"),
    ("gpl-1.0", "gpl", f"(?:gnu )?gpl{_V}1(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl{_V}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl{_V}3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl(?: licen[cs]ed?)?"),
    ("gpl-1.0", "general public", f"(?:gnu )?general public licen[cs]e{_BY_FSF}{_V}1(?: 0)?"),
    ("gpl-2.0", "general public", f"(?:gnu )?general public licen[cs]e{_BY_FSF}{_V}2(?: 0)?"),
    ("gpl-3.0", "general public", f"(?:gnu )?general public licen[cs]e{_BY_FSF}{_V}3(?: 0)?"),
    ("gpl-2.0", "of the gnu", "version 2(?: 0)? of the gnu (?:general public licen[cs]e|gpl)"),
    ("gpl-3.0", "of the gnu", "version 3(?: 0)? of the gnu (?:general public licen[cs]e|gpl)"),
    ("gpl", "general public", "(?:gnu )?general public licen[cs]e"),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl{_V}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{_V}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: licen[cs]ed?)?"),
    ("lgpl-2.1", "general public",
     f"(?:gnu )?lesser general public licen[cs]e{_BY_FSF}{_V}2(?: 1| 0)?"),
    ("lgpl-2.0", "general public", f"(?:gnu )?library general public licen[cs]e{_BY_FSF}{_V}2(?: 0)?"),
    ("lgpl-3.0", "general public", f"(?:gnu )?lesser general public licen[cs]e{_BY_FSF}{_V}3(?: 0)?"),
    ("lgpl", "general public", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl{_V}3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl(?: licen[cs]ed?)?"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public licen[cs]e{_BY_FSF}{_V}3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl"),
    ("gfdl", "gnu", "gnu free documentation licen[cs]e"),
    ("mit", "mit licen", "mit licen[cs]ed?"),
    ("mit", "licen", "(?:expat|x11) licen[cs]ed?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd licen[cs]ed?|(?:bsd 2 clause|2 clause bsd)(?: licen[cs]ed?)?)"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised) bsd licen[cs]ed?|(?:bsd 3 clause|3 clause bsd)(?: licen[cs]ed?)?)"),
    ("bsd-4-clause", "bsd", "(?:original bsd licen[cs]ed?|(?:bsd 4 clause|4 clause bsd)(?: licen[cs]ed?)?)"),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]ed?"),
    ("isc", "isc", "isc licen[cs]ed?"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]ed?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl{_V}1 1"),
    ("mpl-2.0", "mpl", f"mpl{_V}2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public licen[cs]e"),
    ("epl-1.0", "epl", f"epl{_V}1(?: 0)?"),
    ("epl-2.0", "epl", f"epl{_V}2(?: 0)?"),
    ("epl", "eclipse", "eclipse public licen[cs]e"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("cddl-1.0", "distribution", "common development and distribution license"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("artistic-2.0", "artistic", "artistic license(?: version)?(?: 2 0)?"),
    ("boost-1.0", "boost", "boost software license"),
    ("psf", "python", "python software foundation license"),
    ("php", "php", "php license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("ofl-1.1", "font", "(?:sil )?open font license"),
    ("odbl", "database", "open (?:data commons open )?database license"),
    ("odc-by", "commons", "open data commons attribution license"),
    ("ogl", "government", "open government licen[cs]e"),
    ("cc-by", "cc by", "cc by(?: license)?(?: [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: license)?(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: license)?(?: [1-4] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc", "creative", "creative commons licen[cs]ed?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: license)?(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: license)?(?: [1-4] [05])?"),
    ("cc0", "cc0", "cc0(?: license)?(?: 1 0)?"),
    ("cc0", "creative", "creative commons zero(?: license)?(?: 1 0)?"),
    ("public-domain", "domain", "public domain"),
    ("unlicense", "unlicense", "unlicense"),
    ("proprietary", "rights", "all rights reserved"),
    ("afl-3.0", "academic free", f"academic free licen[cs]e(?:{_V}3(?: 0)?)?"),
    ("osl-3.0", "open software", f"open software licen[cs]e(?:{_V}3(?: 0)?)?"),
    ("ecl-2.0", "educational community", f"educational community licen[cs]e(?:{_V}2(?: 0)?)?"),
    ("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("artistic-1.0", "artistic", f"artistic licen[cs]e{_V}1(?: 0)?"),
    ("cecill", "cecill", "(?:cecill(?: free software)? licen[cs]e|licence cecill)"),
    ("cecill-b", "cecill b", "(?:cecill b(?: free software)? licen[cs]e|licence cecill b)"),
    ("cecill-c", "cecill c", "(?:cecill c(?: free software)? licen[cs]e|licence cecill c)"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)? licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("ruby", "ruby", "ruby(?: s)? licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
    ("tcl", "tcl", "tcl(?: tk)? licen[cs]e"),
    ("zpl-2.1", "zope", f"zope public licen[cs]e(?:{_V}2 1)?"),
    ("sleepycat", "sleepycat", "sleepycat licen[cs]e"),
    ("ipl-1.0", "ibm public", "ibm public licen[cs]e"),
    ("cpl-1.0", "common public", "common public licen[cs]e"),
    ("cpal-1.0", "common public attribution", "common public attribution licen[cs]e"),
    ("npl-1.1", "netscape", "netscape public licen[cs]e"),
    ("spl-1.0", "sun public", "sun public licen[cs]e"),
    ("rpl-1.5", "reciprocal public", "reciprocal public licen[cs]e"),
    ("qpl-1.0", "q public", "q public licen[cs]e"),
    ("apsl-2.0", "apple public", "apple public source licen[cs]e"),
    ("lppl-1.3c", "latex project", "latex project public licen[cs]e"),
    ("w3c", "w3c", "w3c software(?: notice and)? licen[cs]e"),
    ("unicode", "unicode", "unicode(?: data files and software)? licen[cs]e"),
    ("icu", "icu", "icu licen[cs]e"),
    ("curl", "curl", "curl licen[cs]e"),
    ("libpng", "libpng", "libpng licen[cs]e"),
    ("ftl", "freetype", "freetype(?: project)? licen[cs]e"),
    ("ijg", "jpeg", "independent jpeg group licen[cs]e"),
    ("imagemagick", "imagemagick", "imagemagick licen[cs]e"),
    ("ubuntu-font", "ubuntu font", "ubuntu font licen[cs]e"),
    ("upl-1.0", "universal permissive", "universal permissive licen[cs]e"),
    ("mulanpsl-2.0", "mulan", "mulan permissive software licen[cs]e"),
    ("blueoak-1.0.0", "blue oak", "blue oak model licen[cs]e"),
    ("wtfpl", "what the fuck", "do what the fuck you want to public licen[cs]e"),
    ("sspl-1.0", "server side", "server side public licen[cs]e"),
    ("busl-1.1", "business source", "business source licen[cs]e"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial licen[cs]e"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)? licen[cs]e"),
    ("cdla-permissive", "community data", "community data licen[cs]e agreement permissive"),
    ("cdla-sharing", "community data", "community data licen[cs]e agreement sharing"),
    ("pddl", "dedication and licen", "(?:open data commons )?public domain dedication and licen[cs]e"),
    ("etalab", "licence ouverte", "licence ouverte(?: open licence)?(?: etalab)?"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland zero"),
    ("free-art", "art", "(?:free art licen[cs]e|licence art libre)"),
    ("gpl", "licence publique", "licence publique générale gnu"),
    ("gpl", "licencia pública", "licencia pública general(?: de)? gnu"),
    ("gpl", "gnu", "gnu gpl lizenz"),
    ("apache", "apache", "apache lizenz"),
    ("bsd", "bsd", "bsd lizenz"),
    ("cc", "creative", "(?:creative commons lizenz|(?:licence|licencia|licenza) creative commons)"),
]

_GRANT = "permission to use copy modify and(?: or)? distribute this software"
_MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
              "associated documentation files the software to deal")

# Characteristic sentences and addresses, by which a licence text or notice is
# known without its name: label, keyword, word pattern.
SENTENCES = [
    ("mit", "to deal in the software", f"{_MIT_GRANT} in the software without restriction"),
    ("mit", "this permission notice shall be", "the above copyright notice and this permission notice shall be "
     "included in all copies or substantial portions of the software"),
    ("ncsa", "to deal with the software", f"{_MIT_GRANT} with the software without restriction"),
    ("boost-1.0", "person or organization", "permission is hereby granted free of charge to any person or "
     "organization obtaining a copy of the software"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without "
     "modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", "endorse or promote", "nor the names of (?:its|their|the) contributors may be used to endorse "
     "or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this "
     "software must display the following acknowledge?ment"),
    ("isc", "with or without fee", f"{_GRANT} for any purpose with or without fee is hereby granted provided that "
     "the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "with or without fee", f"{_GRANT} for any purpose with or without fee is hereby granted the software "
     "is provided as is"),
    ("hpnd", "and without fee", f"{_GRANT} and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "written agreement", f"{_GRANT} and its documentation for any purpose without fee and without a "
     "written agreement is hereby granted"),
    ("zlib", "held liable", "without any express or implied warranty in no event will the authors be held liable "
     "for any damages arising from the use of this software"),
    ("zlib", "plainly marked", "altered source versions must be plainly marked as such"),
    ("gpl", "verbatim copies of the program", "you may copy and distribute verbatim copies of the program s source "
     "code as you receive it"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "this deed", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("beerware", "a beer in return", "you can buy me a beer in return"),
    ("proprietary", "may be reproduced", "no part of this (?:publication|book|work|document) may be reproduced"),
    ("mit", "under", "(?:licensed|released|distributed|published|available) under (?:the )?mit"),
    ("bsd", "under", "(?:licensed|released|distributed|published|available) under (?:the |a )?bsd"),
    ("apache-2.0", "apache", f"(?:licen[cs]e|under)(?: the)? apache{_V}2(?: 0)?"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("gpl-2.0", "gnu org", "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu org", "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl 3 0"),
    *((f"cc-{kind}", "creativecommons org", f"creativecommons org licenses {kind.replace('-', ' ')} [1-4] [05]")
      for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero 1 0"),
    # Titles with their dates.
    ("gpl-1.0", "february 1989", "gnu general public license version 1 february 1989"),
    ("gpl-2.0", "june 1991", "gnu general public license version 2 june 1991"),
    ("gpl-3.0", "29 june 2007", "gnu general public license version 3 29 june 2007"),
    ("lgpl-2.0", "june 1991", "gnu library general public license version 2 june 1991"),
    ("lgpl-2.1", "february 1999", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", "29 june 2007", "gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3.0", "19 november 2007", "gnu affero general public license version 3 19 november 2007"),
    ("apache-2.0", "january 2004", "apache license version 2 0 january 2004"),
    ("wtfpl", "december 2004", "do what the fuck you want to public license version 2 december 2004"),
    ("ofl-1.1", "26 february 2007", "sil open font license version 1 1 26 february 2007"),
    # Notices at the top of files.
    ("gpl", "this program is free software", "this program is free software you can redistribute it and or modify it "
     "under the terms of the gnu general public license"),
    ("lgpl", "this library is free software", "this library is free software you can redistribute it and or modify it "
     "under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "this program is free software", "this program is free software you can redistribute it and or modify it "
     "under the terms of the gnu affero general public license"),
    ("gfdl", "modify this document", "permission is granted to copy distribute and or modify this document under the "
     "terms of the gnu free documentation license"),
    ("apache-2.0", "agreed to in writing", "unless required by applicable law or agreed to in writing software "
     "distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("apache-2.0", "contributor license agreements", "licensed to the apache software foundation asf under one or "
     "more contributor license agreements"),
    ("apache", "apache software foundation", "this product includes software developed (?:at|by) the apache software "
     "foundation"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "contents of this file", "the contents of this file are subject to the mozilla public license "
     "version 1 1"),
    ("npl-1.1", "contents of this file", "the contents of this file are subject to the netscape public license"),
    ("cddl-1.0", "contents of this file", "the contents of this file are subject to the terms of the common "
     "development and distribution license"),
    ("bsd", "bsd style", "use of this source code is governed by a bsd style license"),
    ("mit", "mit style", "use of this source code is governed by an mit style license"),
    ("perl", "same terms as perl", "the same terms as perl(?: 5)? itself"),
    ("ofl-1.1", "this font software", "this font software is licensed under the sil open font license"),
    ("proprietary", "trade secret", "contains? (?:confidential|proprietary)(?: information)? and trade secrets? "
     ".{0,40}all rights reserved"),
    ("proprietary", "prior written permission", "without the prior written permission of the (?:publisher|author|"
     "copyright (?:holder|owner))"),
    # Sentences that only one licence has.
    ("gpl", "take away your freedom", "the licenses for most software are designed to take away your freedom to share "
     "and change it"),
    ("gpl-3.0", "free copyleft license", "the gnu general public license is a free copyleft license for software and "
     "other kinds of works"),
    ("agpl-3.0", "free copyleft license", "the gnu affero general public license is a free copyleft license for "
     "software and other kinds of works"),
    ("apache-2.0", "each contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non "
     "exclusive no charge royalty free irrevocable copyright license"),
    ("mpl-2.0", "secondary licenses", "incompatible with secondary licenses"),
    ("epl", "accompanying program", "the accompanying program is provided under the terms of this eclipse public "
     "license"),
    ("ms-pl", "accompanying software", "this license governs use of the accompanying software if you use the software "
     "you accept this license"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("bsd-3-clause", "endorse or promote", "neither the name of .{1,80} nor the names of its contributors may be used "
     "to endorse or promote products"),
    ("apache-1.1", "nor may apache", "may not be called apache nor may apache appear in their name"),
    ("openssl", "openssl toolkit", "this product includes software developed by the openssl project for use in the "
     "openssl toolkit"),
    ("upl-1.0", "larger works", "any person obtaining a copy of this software associated documentation and or data "
     "collectively the software free of charge and under any and all copyright rights .{0,200}larger works"),
    ("ofl-1.1", "sold by itself", "neither the font software nor any of its individual components in original or "
     "modified versions may be sold by itself"),
    ("cc", "creative commons public license", "provided under the terms of this creative commons public license"),
    ("cc", "some rights reserved", "some rights reserved"),
    ("cc0", "neighboring rights", "has waived all copyright and related or neighboring rights"),
    ("cc0", "no rights reserved", "no rights reserved"),
    ("public-domain", "disclaims copyright", "the author disclaims copyright to this source code"),
    ("public-domain", "into the public domain", "(?:i|we|the authors?) hereby (?:place|release) .{1,80} into the public "
     "domain"),
    # Addresses of licence texts.
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("apache-2.0", "opensource org", "opensource org licenses? apache 2 0"),
    ("gfdl", "gnu org", "gnu org licenses fdl"),
    ("mpl-2.0", "mozilla org", "mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla org", "mozilla org mpl mpl 1 1"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("boost-1.0", "boost org", "boost org license 1 0"),
    ("odbl", "opendatacommons org", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org", "opendatacommons org licenses pddl"),
    # Statements in other languages, where "mit" alone may be a common word.
    ("mit", "licence mit", "(?:sous|la) licence mit"),
    ("mit", "licencia mit", "(?:bajo|la) licencia mit"),
    ("mit", "mit lizenz", "unter der mit lizenz"),
    ("proprietary", "tous droits réservés", "tous droits réservés"),
    ("proprietary", "todos los derechos reservados", "todos los derechos reservados"),
    ("proprietary", "alle rechte vorbehalten", "alle rechte vorbehalten"),
]

# Ways in which a text states its licence, the most telling first.
STATEMENTS = {
    100: "spdx license identifier {}",
    90: "(?:licensed|released|distributed|published|available) under (?:the |a )?(?:terms of )?(?:the )?{}",
    80: "(?:subject to|governed by|covered by|under) (?:the )?(?:terms of )?(?:the )?{}",
    70: "{} applies",
    60: "see (?:the )?{}",
    50: "{}",
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GATE = ("(?i)li[cz]en[csz]|gpl|cc[^a-z0-9]+by|cc0|creative|commons|domain|rights|gfdl|bsd|apache|"
         "[me]pl[^a-z0-9]{0,3}(?:v|version)?[^a-z0-9]{0,3}[12]|under[^a-z0-9]+(?:the[^a-z0-9]+)?mit|"
         "permission|redistribution|warranty|advertising|endorse|altered|verbatim|this[^a-z0-9]+deed|beer[^a-z0-9]+in|reproduced|"
         "openssl|not[^a-z0-9]+evil|font[^a-z0-9]+software|disclaims|larger[^a-z0-9]+works|same[^a-z0-9]+terms|"
         "droits|derechos|rechte[^a-z0-9]+vorbehalten")
# Never part of a text's words, which hold no control characters.
_MARK = "\x01"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[dict]:
    """Every way of stating every name, the sentences of licence texts, licence
    identifiers as source files carry them, and the phrases that always count."""
    rules = [{"label": label, "priority": priority, "base": False, "keyword": keyword,
              "pattern": f" {form.format(f'(?:{name})')}(?= )"}
             for label, keyword, name in NAMES for priority, form in STATEMENTS.items()]
    rules += [{"label": label, "priority": 90, "base": False, "keyword": keyword, "pattern": f" {sentence}(?= )"}
              for label, keyword, sentence in SENTENCES]
    rules += [{"label": label, "priority": 100, "base": False, "keyword": "spdx license identifier",
               "pattern": f" spdx license identifier {re.sub('[-.]', ' ', label)}(?= )"}
              for label in sorted({label for label, *_ in NAMES + SENTENCES})]
    return rules + [{"label": label, "priority": 50, "base": True, "keyword": phrase,
                     "pattern": f" {phrase}(?= )"} for phrase, label in PHRASES.items()]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(text: Column, rule: Column) -> Column:
    """Where the rule's pattern stands: first word (from 0) and word after.

    A mark before each match ends up on the word before it, whose index is that of the
    match's first word.  This takes time in proportion to the text, however many
    matches there are."""
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit(f"{_MARK}$0")), " ")
    words = F.transform(marked, lambda word, i: F.when(F.endswith(word, F.lit(_MARK)), i))
    starts = F.filter(words, lambda i: i.isNotNull())
    held = F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), _spaces)
    return F.when(F.rlike(text, rule["pattern"]), F.zip_with(starts, held, lambda first, n: F.struct(
        first.alias("first"), (-first - n).alias("back"), (-rule["priority"]).alias("rank"),
        rule["label"].alias("label"), rule["base"].alias("base")))).otherwise(F.array())


def _kept(found: Column) -> Column:
    """Labels of the detections that no other one suppresses.

    In order of first word, then of length, a detection lies inside another if
    it ends no later than the furthest one before it.  Only those of its own or a
    higher priority count, so the furthest end is kept for each priority."""
    start = F.struct(*[F.lit(0).alias(f"stop{p}") for p in STATEMENTS],
                     F.expr("cast(array() as array<struct<label:string,rank:int>>)").alias("labels"))

    def step(a: Column, d: Column) -> Column:
        inside = F.lit(False)
        for p in STATEMENTS:
            inside |= (-d["rank"] <= p) & (-d["back"] <= a[f"stop{p}"])
        return F.when(inside, a).otherwise(F.struct(
            *[F.when(d["rank"] == -p, F.greatest(a[f"stop{p}"], -d["back"])).otherwise(a[f"stop{p}"]).alias(f"stop{p}")
              for p in STATEMENTS],
            F.array_union(a["labels"], F.array(F.struct(d["label"].alias("label"), d["rank"].alias("rank"))))
            .alias("labels")))
    return F.aggregate(F.array_sort(found), start, step)["labels"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score`` of every document.

    The ``base`` columns count the fixed phrases; ``score`` is the priority of
    the most telling statement kept, from 0 (none) to 1.  Null and empty texts
    have no words and no labels.  Repeated documents each get their row.
    """
    by_keyword = defaultdict(list)
    for rule in signature_rules():
        by_keyword[rule["keyword"]].append(rule)
    groups = F.from_json(
        F.lit(json.dumps([{"keyword": k, "rules": rules} for k, rules in by_keyword.items()])),
        "array<struct<keyword:string,rules:array<struct<label:string,priority:int,base:boolean,pattern:string>>>>")
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_replace(F.translate(F.concat(F.lit(" "), text, F.lit(" ")), _UPPER, _LOWER),
                             _SEPARATORS, " ")
    seen = (docs.select("doc_id", text.alias("text"))
            .select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("bigint").alias("n_words"),
                    F.when(F.col("text").rlike(_GATE), words).alias("words")))
    held = F.filter(groups, lambda g: F.contains(F.col("words"), g["keyword"]))
    found = F.flatten(F.transform(F.flatten(F.transform(held, lambda g: g["rules"])),
                                  lambda r: _places(F.col("words"), r)))
    seen = seen.select("doc_id", "n_words", F.when(F.col("words").isNotNull(), found).alias("found"))
    base = F.filter("found", lambda d: d["base"])
    seen = seen.select("doc_id", "n_words", base.alias("base"),
                       _kept(F.filter("found", lambda d: ~d["base"])).alias("kept"))

    def joined(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    base_labels = F.coalesce(F.transform("base", lambda d: d["label"]), F.expr("cast(array() as array<string>)"))
    labels = F.coalesce(F.transform("kept", lambda d: d["label"]), F.expr("cast(array() as array<string>)"))
    # Licence texts reserve all rights too; that alone tells of a proprietary text.
    every = F.concat(base_labels, labels)
    named = F.array_remove(every, "proprietary")
    ranks = F.concat(F.coalesce(F.transform("kept", lambda d: -d["rank"]), F.array().cast("array<int>")),
                     F.when(F.size("base") > 0, F.array(F.lit(50))).otherwise(F.array().cast("array<int>")))
    return seen.select(
        "doc_id", "n_words", F.coalesce(F.size("base"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["first"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["first"])).cast("bigint").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.when(F.size(named) > 0, named).otherwise(every)).alias("labels"),
        (F.coalesce(F.array_max(ranks), F.lit(0)) / 100).alias("score"))
