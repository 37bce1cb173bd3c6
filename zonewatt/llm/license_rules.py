"""Signatures of licences and rights statements, as (label, keywords, pattern).

Patterns match whole words in normalized text, which consists of lower-case words joined by single spaces: "GPL-2.0"
becomes "gpl 2 0". Every match must contain one of the rule's ``|``-separated keywords, because texts are prefiltered
by keyword before a rule is evaluated. In a pattern, "license" also matches "licence".
"""

_VERSION_PREFIX = "(?:version |ver |v |v)?"
_VERSION_SEPARATOR = f"(?: {_VERSION_PREFIX}|v?)"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = "(?:of the license )?or (?:at your option )?(?:any )?later"
_GPL = f"(?:gnu )?general public license (?:gpl )?{_BY_FSF}{_VERSION_PREFIX}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public license (?:lgpl )?{_BY_FSF}{_VERSION_PREFIX}"
_AGPL = f"(?:gnu )?affero general public license (?:agpl )?{_BY_FSF}{_VERSION_PREFIX}"
_CC = "creative commons (?:license )?attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_LICENSED_UNDER = "(?:licensed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
_SPDX = "spdx license identifier"

# Machine-readable SPDX tags.
TAG_RULES = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
]

# Distinctive phrases from licence texts.
TEXT_RULES = [
    (
        "agpl-3.0",
        "remotely",
        "prominently offer all users interacting with it remotely through a computer network",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic-1.0",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsl-1.0",
        "organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute (?:and modify )?it",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("gpl-3.0", "copyleft", "gnu general public license is a free copyleft license"),
    (
        "hpnd",
        "fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
]

# Licence URLs.
URL_RULES = [
    ("agpl", "agpl", "gnu org licenses agpl"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
]

# Licence names with a version or variant.
VERSION_RULES = [
    ("afl-2.1", "academic|afl", f"(?:academic free license|afl) {_VERSION_PREFIX}2 1"),
    ("afl-3.0", "academic|afl", f"(?:academic free license|afl) {_VERSION_PREFIX}3 0"),
    ("agpl-1.0", "affero", f"{_AGPL}1"),
    ("agpl-3.0", "affero", f"{_AGPL}3"),
    ("agpl-3.0", "agpl|agpl3|agplv3", f"agpl{_VERSION_SEPARATOR}3"),
    ("agpl-3.0-or-later", "affero", f"{_AGPL}3 (?:0 )?{_OR_LATER}"),
    ("apache-1.0", "apache", f"apache (?:software )?license {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?license {_VERSION_PREFIX}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?license {_VERSION_PREFIX}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? licensed?"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER}apache {_VERSION_PREFIX}2(?: 0)?"),
    (
        "apsl-2.0",
        "apple|apsl",
        f"(?:apple public source license|apsl) {_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic license {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic license {_VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd|freebsd", "(?:simplified bsd|freebsd) license"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd license"),
    ("bsd-3-clause-clear", "bsd", "clear bsd license|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd license",
    ),
    (
        "busl-1.1",
        "business|busl",
        f"(?:business source license|busl) {_VERSION_PREFIX}1 1",
    ),
    ("cc-by", "attribution", _CC),
    ("cc-by", "cc", r"cc by (?:\d \d|license)"),
    ("cc-by-nc", "attribution", f"{_CC} {_NC}"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-nd", "attribution", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "attribution", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nd", "attribution", f"{_CC} {_ND}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "attribution", f"{_CC} {_SA}"),
    ("cc-by-sa", "cc", "cc by sa"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "atribución|reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0-1.0", "cc0", f"cc0 (?:1 0|license|public domain)|{_LICENSED_UNDER}cc0"),
    ("cc0-1.0", "commons", "creative commons (?:zero|cc0)"),
    (
        "cddl-1.0",
        "development|cddl",
        f"(?:common development and distribution license|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "development|cddl",
        f"(?:common development and distribution license|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:community data license agreement|cdla) sharing"),
    ("cecill-2.1", "cecill", f"cecill (?:license )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "ecl-2.0",
        "educational|ecl",
        f"(?:educational community license|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic license {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse|epl", f"(?:eclipse public license|epl) {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse|epl", f"(?:eclipse public license|epl) {_VERSION_PREFIX}2 0"),
    (
        "eupl-1.1",
        "european|eupl",
        f"(?:european union public license|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(?:european union public license|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation|gfdl",
        f"(?:gnu free documentation license|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation|gfdl",
        f"(?:gnu free documentation license|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation|gfdl",
        f"(?:gnu free documentation license|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general", f"{_GPL}1"),
    ("gpl-2.0", "general", f"{_GPL}2"),
    ("gpl-2.0", "general", "version 2 of the gnu general public license"),
    ("gpl-2.0", "gpl|gpl2|gplv2", f"gpl{_VERSION_SEPARATOR}2"),
    ("gpl-2.0-or-later", "general", f"{_GPL}2 (?:0 )?{_OR_LATER}"),
    (
        "gpl-2.0-or-later",
        "gpl|gpl2|gplv2",
        f"gpl{_VERSION_SEPARATOR}2 (?:0 )?{_OR_LATER}",
    ),
    ("gpl-3.0", "general", f"{_GPL}3"),
    ("gpl-3.0", "general", "version 3 of the gnu general public license"),
    ("gpl-3.0", "gpl|gpl3|gplv3", f"gpl{_VERSION_SEPARATOR}3"),
    ("gpl-3.0-or-later", "general", f"{_GPL}3 (?:0 )?{_OR_LATER}"),
    (
        "gpl-3.0-or-later",
        "gpl|gpl3|gplv3",
        f"gpl{_VERSION_SEPARATOR}3 (?:0 )?{_OR_LATER}",
    ),
    ("lgpl-2.0", "lesser|library", f"{_LGPL}2"),
    ("lgpl-2.0", "lgpl|lgpl2|lgplv2", f"lgpl{_VERSION_SEPARATOR}2"),
    ("lgpl-2.1", "lesser|library", f"{_LGPL}2 1"),
    ("lgpl-2.1", "lgpl|lgpl2|lgplv2", f"lgpl{_VERSION_SEPARATOR}2 1"),
    ("lgpl-2.1-or-later", "lesser|library", f"{_LGPL}2 1 {_OR_LATER}"),
    ("lgpl-3.0", "lesser|library", f"{_LGPL}3"),
    ("lgpl-3.0", "lgpl|lgpl3|lgplv3", f"lgpl{_VERSION_SEPARATOR}3"),
    ("lgpl-3.0-or-later", "lesser|library", f"{_LGPL}3 (?:0 )?{_OR_LATER}"),
    (
        "lppl-1.3",
        "latex|lppl",
        f"(?:latex project public license|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl-1.0", "mozilla|mpl", f"(?:mozilla public license|mpl) {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla|mpl", f"(?:mozilla public license|mpl) {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla|mpl", f"(?:mozilla public license|mpl) {_VERSION_PREFIX}2 0"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software license) {_VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font|ofl", f"(?:(?:sil )?open font license|ofl) {_VERSION_PREFIX}1 1"),
    ("ogl-uk-3.0", "government", f"open government license {_VERSION_PREFIX}3(?: 0)?"),
    ("osl-3.0", "software|osl", f"(?:open software license|osl) {_VERSION_PREFIX}3 0"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("zpl-2.1", "zope|zpl", f"(?:zope public license|zpl) {_VERSION_PREFIX}2 1"),
]

# Licence names without a version.
NAME_RULES = [
    ("0bsd", "bsd|0bsd", "zero clause bsd|bsd zero clause|0bsd license"),
    ("afl", "academic", "academic free license"),
    ("agpl", "affero", "(?:gnu )?affero (?:general public license|gpl)"),
    ("agpl", "agpl", f"agpl licensed?|{_LICENSED_UNDER}(?:gnu )?agpl"),
    ("apache", "apache", "apache (?:software )?license"),
    ("apsl", "apple", "apple public source license"),
    ("artistic", "perl", "perl artistic license|under the same terms as perl itself"),
    ("beerware", "beer|beerware", "beer ?ware license"),
    ("blueoak", "oak", "blue oak model license"),
    ("bsd", "bsd", "bsd (?:style |like )?licensed?"),
    ("bsl-1.0", "boost", "boost software license"),
    ("busl", "business", "business source license"),
    ("cddl", "development", "common development and distribution license"),
    ("cecill", "cecill", "cecill license|license cecill"),
    ("cern-ohl", "cern", "cern (?:open hardware license|ohl)"),
    ("commons-clause", "commons", "commons clause license"),
    ("cpal", "attribution", "common public attribution license"),
    ("cpl", "common", "common public license"),
    ("cpol", "project", "code project open license"),
    (
        "creative-commons",
        "commons",
        "creative commons (?:license|lizenz)|(?:license|licencia) creative commons",
    ),
    ("edl", "eclipse", "eclipse distribution license"),
    ("efl", "eiffel", "eiffel forum license"),
    ("epl", "eclipse", "eclipse public license"),
    ("erlpl", "erlang", "erlang public license"),
    ("etalab", "ouverte", "license ouverte"),
    ("eupl", "european", "european union public license"),
    ("free-art", "art", "free art license|license art libre"),
    ("ftl", "freetype", "freetype (?:project )?license"),
    ("gfdl", "gnu", "gnu (?:free documentation license|fdl)"),
    ("gpl", "general|gnu", "(?:gnu general|general|gnu) public license"),
    ("gpl", "gpl", f"gnu gpl|gpl licensed?|{_LICENSED_UNDER}gpl"),
    ("gpl", "publique", "license publique générale"),
    ("gpl", "pública", "licencia pública general"),
    ("icu", "icu", "icu license"),
    ("ipl", "ibm", "ibm public license"),
    ("isc", "isc", "isc licensed?"),
    (
        "lgpl",
        "lesser|library",
        "(?:gnu )?(?:lesser|library) (?:gnu )?(?:general public license|gpl)",
    ),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl licensed?|{_LICENSED_UNDER}lgpl"),
    ("libpng", "libpng", "libpng license"),
    ("lppl", "latex", "latex project public license"),
    (
        "mit",
        "license|licence|licensed|licenced|lizenz",
        "mit (?:style )?licensed?|unter der mit lizenz|license mit",
    ),
    ("mit", "expat", "expat license"),
    ("mit", "under", f"{_LICENSED_UNDER}mit"),
    ("mpl", "mozilla", "mozilla public license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "reciprocal", "microsoft reciprocal license"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", "ncsa (?:open source )?license"),
    ("npl", "netscape", "netscape public license"),
    ("odbl", "database|odbl", "open database license|odbl (?:1 0|license)"),
    ("odc-by", "commons|odc", "open data commons attribution|odc by (?:1 0|license)"),
    ("ofl", "font", "(?:sil )?open font license"),
    ("ogl", "government", "open government license"),
    ("oldap", "openldap", "openldap public license"),
    (
        "openrail",
        "openrail|rail",
        "(?:creativeml|bigscience) open ?rail|openrail (?:m )?license",
    ),
    ("openssl", "openssl", "openssl license"),
    ("opl", "publication", "open publication license"),
    ("osl", "software", "open software license"),
    ("pddl", "dedication", "public domain dedication and license"),
    ("php", "php", "php license"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf", "python|psf", "(?:python software foundation|psf) license"),
    ("qpl", "q", "q public license"),
    ("ruby", "ruby", "ruby license|under the same terms as ruby"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?license"),
    ("sspl", "server", "server side public license"),
    ("unicode", "unicode", "unicode (?:inc )?license"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl", "permissive", "universal permissive license"),
    ("vim", "vim", "vim license"),
    (
        "w3c",
        "w3c",
        "w3c (?:software (?:and document )?(?:notice and )?|document )?license",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11 license"),
    ("zlib", "zlib", "zlib (?:libpng )?license"),
    ("zpl", "zope", "zope public license"),
]

# Rights statements that do not name a licence.
STATEMENT_RULES = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-redistribution",
        "reproduced",
        "no part of this (?:publication|book|work|document) may be reproduced",
    ),
    (
        "no-redistribution",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "non-commercial",
        "commercial|noncommercial",
        f"for (?:personal )?(?:and )?{_NC} (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){1,10} prohibited",
    ),
    ("proprietary", "agreement", "end user license agreement"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|text) is in the public domain",
    ),
]

# Rule groups in descending priority order, each with the confidence assigned to its matches.
CONFIDENCE_TIERS = [
    (TAG_RULES, 1.0),
    (TEXT_RULES, 0.95),
    (VERSION_RULES, 0.9),
    (URL_RULES, 0.85),
    (NAME_RULES, 0.7),
    (STATEMENT_RULES, 0.5),
]
