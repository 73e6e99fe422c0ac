"""Detection rules for licenses and other rights statements.

Each rule has a label, keywords, and a regular expression. Rules match whole words in text normalized to lowercase
words separated by single spaces, so "GPL-2.0+" becomes ``gpl 2 0``. Every match must contain all the keywords.

Groups are ordered by priority, as are the rules within each group: when two detections cover the same span,
the earlier rule takes precedence.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: str
    pattern: str
    priority: int
    """Confidence from 0 to 100, also used to resolve overlapping detections."""


# Label for false positives. These matches suppress the detections they contain and are not reported.
NOT_A_LICENSE = ""

_FALSE_POSITIVE_RULES = [
    (
        "",
        "not under",
        r"not (?:licensed|released|available|distributed) under (?:\w+ ){1,6}?licen[cs]e",
    ),
    (
        "",
        "longer under",
        r"no longer (?:licensed|released|available) under (?:\w+ ){1,6}?licen[cs]e",
    ),
    (
        "",
        "domain not",
        r"not (?:yet )?(?:in|part of|released into|dedicated to) the public domain",
    ),
    ("", "domain public", r"public domain (?:names?|servers?|controllers?|registry)"),
    ("", "cc by", r"cc by (?:e ?mail|fax|post|mistake|accident|default)"),
    ("", "gpl compatible", r"gpl compatible|compatible with the (?:gnu )?gpl"),
    ("", "gpl", r"(?:carburant|gaz|voiture|moteur|station|bouteille) (?:au |de )?gpl"),
]

# Excerpts from license texts and their required notices.
_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby charge",
        r"hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial portions",
        r"this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium advertising",
        r"the name of the x consortium shall not be used in advertising",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        r"hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc",
        "hereby fee",
        r"this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby fee",
        r"for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby documentation",
        r"its documentation for any purpose (?:and without fee is|is) hereby granted",
    ),
    (
        "bsd",
        "redistribution binary",
        r"redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        r"may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        r"all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause-clear",
        "patent implied",
        r"no express or implied licenses to any party s patent rights",
    ),
    (
        "apache-2.0",
        "asf contributor",
        r"licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction definitions",
        r"conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "apache-1.1",
        "apache includes",
        r"this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-3.0",
        "copyleft gnu",
        r"the gnu general public license is a free copyleft license",
    ),
    (
        "agpl-3.0",
        "copyleft affero",
        r"the gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3.0",
        "lesser incorporates",
        r"version of the gnu lesser general public license incorporates the terms",
    ),
    (
        "gfdl",
        "invariant sections",
        r"with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        r"if a copy of the mpl was not distributed with this file",
    ),
    (
        "cddl-1.0",
        "cddl header",
        r"include this cddl header in each file|cddl header start",
    ),
    (
        "zlib",
        "misrepresented origin",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "plainly altered",
        r"altered source versions must be plainly marked as such",
    ),
    (
        "unlicense",
        "unencumbered",
        r"this is free and unencumbered software released into the public domain",
    ),
    ("wtfpl", "fuck want", r"do what the fuck you want to(?: public license)?"),
    (
        "beerware",
        "beer worth",
        r"this stuff is worth it you can buy me a beer in return",
    ),
    ("json", "evil software", r"the software shall be used for good not evil"),
    ("blessing", "blessing legal", r"in place of a legal notice here is a blessing"),
    (
        "ofl-1.1",
        "font hereby",
        r"hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "postgresql",
        "hereby agreement",
        r"without fee and without a written agreement is hereby granted",
    ),
    ("ncsa", "restriction deal", r"to deal with the software without restriction"),
    (
        "openssl",
        "openssl includes",
        r"this product includes software developed by the openssl project",
    ),
    ("php", "php freely", r"this product includes php(?: software)? freely available"),
    ("artistic", "perl itself", r"under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby itself", r"under the same terms as ruby itself"),
    (
        "fsfap",
        "royalty medium",
        r"with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited permission",
        r"gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "unicode",
        "unicode obtaining",
        r"to any person obtaining a copy of the unicode data files",
    ),
    (
        "cc0-1.0",
        "waived copyright",
        r"has waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0-1.0",
        "affirmer",
        r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives",
    ),
    (
        "public-domain",
        "identified restrictions",
        r"identified as being free of known restrictions under copyright law",
    ),
    (
        "verbatim",
        "verbatim copying",
        r"verbatim copying and distribution of this entire \w+ (?:is|are) permitted",
    ),
    (
        "ietf-trust",
        "ietf provisions",
        r"subject to bcp 78 and the ietf trust s legal provisions",
    ),
]

_LICENSE = r"licen[cs]e"
_VERSION = r"(?: version | ver | v ?| )?"
_FSF_VERSION_PREFIX = (
    rf"(?: as published by the free software foundation)?(?: either)?{_VERSION}"
)
_CC_ATTRIBUTION = r"(?:creative commons|cc) attribution"
_NC = r"non ?commercial"
_SA = r"share ?alike"
_ND = r"no ?deriv(?:s|atives|ative works)"

# License names with a version or variant, and license URLs.
_EXACT_NAME_RULES = [
    (
        "agpl-3.0",
        "affero",
        rf"(?:gnu )?affero (?:general public {_LICENSE}|gpl){_FSF_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-1.0", "affero", rf"affero general public {_LICENSE}{_VERSION}1(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl (?:version |v ?)?3(?: 0)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3"),
    (
        "lgpl-3.0",
        "lesser",
        rf"(?:gnu )?lesser (?:general public {_LICENSE}|gpl){_FSF_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        rf"(?:gnu )?lesser (?:general public {_LICENSE}|gpl){_FSF_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2.0",
        "library public",
        rf"(?:gnu )?library general public {_LICENSE}{_FSF_VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?2 1"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?2(?: 0)?"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2 1"),
    ("lgpl-2.0", "lgplv2", r"(?:gnu )?lgplv2"),
    (
        "gpl-3.0",
        "general public",
        rf"(?:gnu )?general public {_LICENSE}(?: gpl)?{_FSF_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        rf"(?:gnu )?general public {_LICENSE}(?: gpl)?{_FSF_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "gpl-1.0",
        "general public",
        rf"(?:gnu )?general public {_LICENSE}(?: gpl)?{_FSF_VERSION_PREFIX}1(?: 0)?",
    ),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl (?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl (?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    (
        "gfdl-1.3",
        "documentation free",
        rf"(?:gnu )?free documentation {_LICENSE}{_VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation free",
        rf"(?:gnu )?free documentation {_LICENSE}{_VERSION}1 2",
    ),
    (
        "gfdl-1.1",
        "documentation free",
        rf"(?:gnu )?free documentation {_LICENSE}{_VERSION}1 1",
    ),
    (
        "apache-2.0",
        "apache",
        rf"apache (?:software |public )?{_LICENSE}{_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", rf"apache v?2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        rf"(?:{_LICENSE}(?: identifier)?|under(?: the)?) apache v?2(?: 0)?",
    ),
    ("apache-2.0", "apache licenses", r"apache org licenses license 2 0"),
    (
        "apache-1.1",
        "apache",
        rf"apache (?:software )?{_LICENSE}{_VERSION}1 1|license identifier apache 1 1",
    ),
    ("mit-0", "mit attribution", r"mit no attribution"),
    ("mit-0", "spdx mit", r"spdx license identifier mit 0"),
    ("mit", "spdx mit", r"spdx license identifier mit"),
    ("mit", "opensource mit", r"opensource org licenses? mit(?: license)?"),
    ("isc", "spdx isc", r"spdx license identifier isc"),
    ("zlib", "spdx zlib", r"spdx license identifier zlib"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd zero", rf"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("bsd-2-clause-patent", "bsd patent", r"bsd 2 clause (?:plus )?patent"),
    (
        "bsd-3-clause-clear",
        "bsd clear",
        rf"bsd 3 clause clear|the clear bsd {_LICENSE}",
    ),
    (
        "bsd-2-clause",
        "bsd clause",
        rf"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd clause",
        rf"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd clause",
        rf"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd simplified", rf"simplified bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", rf"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", rf"(?:original|old) bsd {_LICENSE}"),
    ("mpl-2.0", "mozilla", rf"mozilla public {_LICENSE}{_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public {_LICENSE}{_VERSION}1 1"),
    ("mpl-2.0", "mpl", r"mpl v?2 0"),
    ("mpl-1.1", "mpl", r"mpl v?1 1"),
    ("epl-2.0", "eclipse", rf"eclipse public {_LICENSE}{_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public {_LICENSE}{_VERSION}1(?: 0)?"),
    ("epl-2.0", "epl", r"epl (?:v?2 0|v20)"),
    ("epl-1.0", "epl", r"epl (?:v?1 0|v10)"),
    ("eupl-1.2", "eupl", r"eupl (?:version |v ?)?1 2"),
    ("eupl-1.1", "eupl", r"eupl (?:version |v ?)?1 1"),
    ("cddl-1.1", "cddl", r"cddl (?:version |v ?)?1 1"),
    ("cddl-1.0", "cddl", r"cddl (?:version |v ?)?1 0"),
    ("artistic-2.0", "artistic", rf"artistic (?:{_LICENSE} )?(?:version |v ?)?2 0"),
    ("artistic-1.0", "artistic", rf"artistic (?:{_LICENSE} )?(?:version |v ?)?1 0"),
    ("afl-3.0", "academic", rf"academic free {_LICENSE}(?: afl)?{_VERSION}3(?: 0)?"),
    (
        "osl-3.0",
        "software open",
        rf"open software {_LICENSE}(?: osl)?{_VERSION}3(?: 0)?",
    ),
    ("ecl-2.0", "educational", rf"educational community {_LICENSE}{_VERSION}2(?: 0)?"),
    (
        "lppl-1.3",
        "latex",
        rf"latex project public {_LICENSE}(?: either)?{_VERSION}1 3[a-c]?",
    ),
    (
        "bsl-1.0",
        "boost",
        rf"boost software {_LICENSE}(?:{_VERSION}1 0)?|boost org license 1 0",
    ),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("ofl-1.1", "ofl", r"ofl v?1 1|scripts sil org ofl"),
    ("psf-2.0", "psf", rf"psf (?:{_LICENSE}(?: agreement)?|2 0)"),
    ("zpl-2.1", "zope", rf"zope public {_LICENSE}(?: zpl)?{_VERSION}2 1"),
    ("cecill-b", "cecill", r"cecill b"),
    ("cecill-c", "cecill", r"cecill c"),
    ("cecill-2.1", "cecill", r"cecill (?:version |v ?)?2 1"),
    ("elastic-2.0", "elastic", rf"elastic {_LICENSE}{_VERSION}2(?: 0)?"),
    (
        "mulanpsl-2.0",
        "mulan",
        rf"mulan (?:psl|permissive software {_LICENSE}){_VERSION}2",
    ),
    ("cc-by-nc-sa", "cc nc sa", r"cc by nc sa"),
    ("cc-by-nc-nd", "cc nc nd", r"cc by nc nd"),
    ("cc-by-nc", "cc nc", r"cc by nc"),
    ("cc-by-nd", "cc nd", r"cc by nd"),
    ("cc-by-sa", "cc sa", r"cc by sa"),
    ("cc-by", "cc by", r"cc by [1-4] [05]"),
    ("cc-by-nc-sa", "attribution", rf"{_CC_ATTRIBUTION} {_NC} {_SA}"),
    ("cc-by-nc-nd", "attribution", rf"{_CC_ATTRIBUTION} {_NC} {_ND}"),
    ("cc-by-nc", "attribution", rf"{_CC_ATTRIBUTION} {_NC}"),
    ("cc-by-nd", "attribution", rf"{_CC_ATTRIBUTION} {_ND}"),
    ("cc-by-sa", "attribution", rf"{_CC_ATTRIBUTION} {_SA}"),
    ("cc-by", "attribution", _CC_ATTRIBUTION),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        r"creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark"),
    (
        "cc0-1.0",
        "cc0",
        r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0-1.0", "zero", r"(?:creative commons|cc) zero"),
    (
        "cc-by-nc-sa",
        "namensnennung",
        r"namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        r"namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    ("cc-by-nc", "namensnennung", r"namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", r"namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        r"namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", r"namensnennung [1-4] [05]"),
    (
        "cc-by-nc",
        "commerciale attribution",
        r"(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "modification attribution",
        r"(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage attribution",
        r"(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc-sa",
        "nocomercial",
        r"(?:atribución|reconocimiento) nocomercial compartirigual",
    ),
    (
        "cc-by-nc-nd",
        "nocomercial",
        r"(?:atribución|reconocimiento) nocomercial sin(?:derivadas|obraderivada)",
    ),
    ("cc-by-nc", "nocomercial", r"(?:atribución|reconocimiento) nocomercial"),
    ("cc-by-sa", "compartirigual", r"(?:atribución|reconocimiento) compartirigual"),
    ("odbl-1.0", "odbl", r"odbl"),
    ("odc-by-1.0", "odc", r"odc by"),
    ("odc-by-1.0", "commons attribution", rf"open data commons attribution {_LICENSE}"),
    ("pddl-1.0", "dedication domain", rf"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        rf"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        rf"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("ogl-uk-3.0", "government open", rf"open government {_LICENSE}{_VERSION}3(?: 0)?"),
    ("ogl-canada", "government canada", rf"open government {_LICENSE} canada"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        r"datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?",
    ),
    ("dl-de-zero-2.0", "datenlizenz", r"datenlizenz deutschland zero"),
    ("polyform-noncommercial", "polyform", r"polyform noncommercial"),
    ("polyform-small-business", "polyform", r"polyform small business"),
]

# Unversioned license names and license families.
_GENERIC_NAME_RULES = [
    ("agpl", "affero", rf"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    (
        "lgpl",
        "general public",
        rf"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("gpl", "general public", rf"(?:gnu )?general public {_LICENSE}"),
    ("gpl", "gnu", rf"gnu (?:public {_LICENSE}|gpl|org (?:licenses|copyleft) gpl)"),
    ("gpl", "publique générale", r"licence publique générale(?: gnu)?"),
    ("gpl", "licencia pública", r"licencia pública general(?: de gnu)?"),
    ("gfdl", "documentation free", rf"(?:gnu )?free documentation {_LICENSE}"),
    ("apache", "apache", rf"apache (?:software )?{_LICENSE}"),
    ("mit", "license mit", r"mit (?:x11 |style )?license|license mit"),
    ("mit", "licence mit", r"mit licence|licence mit"),
    ("mit", "licensed mit", r"mit licensed|licensed under (?:the )?mit"),
    ("mit", "licencia mit", r"licencia mit"),
    ("mit", "lizenz mit", r"unter der mit lizenz"),
    ("mit", "expat", rf"expat {_LICENSE}"),
    ("x11", "x11", rf"x11 {_LICENSE}"),
    ("isc", "isc", rf"isc {_LICENSE}d?|license isc"),
    ("bsd", "bsd", rf"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd-2-clause", "freebsd", rf"freebsd {_LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", rf"eclipse distribution {_LICENSE}"),
    ("mpl", "mozilla", rf"mozilla public {_LICENSE}"),
    ("npl", "netscape", rf"netscape public {_LICENSE}"),
    ("epl", "eclipse", rf"eclipse public {_LICENSE}"),
    ("cpl-1.0", "common public", rf"common public {_LICENSE}"),
    ("cpal-1.0", "common attribution", rf"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", rf"ibm public {_LICENSE}"),
    (
        "cddl",
        "development distribution",
        rf"common development and distribution {_LICENSE}",
    ),
    ("eupl", "european union", rf"european union public {_LICENSE}"),
    (
        "artistic",
        "artistic",
        rf"(?:perl|under the(?: terms of the)?) artistic {_LICENSE}",
    ),
    ("afl", "academic", rf"academic free {_LICENSE}"),
    ("osl", "software open", rf"open software {_LICENSE}"),
    ("lppl", "latex", rf"latex project public {_LICENSE}"),
    ("ms-pl", "microsoft", rf"microsoft public {_LICENSE}"),
    ("ms-rl", "microsoft", rf"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", rf"apple public source {_LICENSE}"),
    ("upl-1.0", "permissive universal", rf"universal permissive {_LICENSE}"),
    ("psf-2.0", "python foundation", rf"python software foundation {_LICENSE}"),
    ("php", "php", rf"the php {_LICENSE}"),
    ("ruby", "ruby", rf"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", rf"postgresql {_LICENSE}"),
    ("openssl", "openssl", rf"openssl {_LICENSE}"),
    ("openldap", "openldap", rf"openldap public {_LICENSE}"),
    ("zlib", "zlib", rf"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", rf"zope public {_LICENSE}"),
    ("vim", "vim", rf"vim {_LICENSE}"),
    ("ncsa", "ncsa", rf"ncsa open source {_LICENSE}"),
    ("nasa-1.3", "nasa", r"nasa open source agreement"),
    (
        "w3c",
        "w3c",
        rf"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("unicode", "unicode", rf"unicode (?:inc )?{_LICENSE}"),
    ("ofl-1.1", "font open", rf"(?:sil )?open font {_LICENSE}"),
    ("ufl-1.0", "ubuntu font", rf"ubuntu font {_LICENSE}"),
    ("qpl-1.0", "q public", rf"q public {_LICENSE}"),
    ("sleepycat", "sleepycat", rf"sleepycat (?:public )?{_LICENSE}"),
    ("blueoak-1.0", "oak model", rf"blue oak model {_LICENSE}"),
    ("erlpl-1.1", "erlang", rf"erlang public {_LICENSE}"),
    ("cern-ohl", "cern", rf"cern (?:ohl|open hardware {_LICENSE})"),
    ("unlicense", "unlicense", r"(?:the|license|identifier) unlicense|unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beer ware", rf"beer ware {_LICENSE}"),
    ("sspl-1.0", "server side", rf"server side public {_LICENSE}"),
    ("busl-1.1", "business source", rf"business source {_LICENSE}"),
    ("fsl", "functional source", rf"functional source {_LICENSE}"),
    ("commons-clause", "commons clause", r"commons clause"),
    ("hippocratic", "hippocratic", rf"hippocratic {_LICENSE}"),
    ("openrail", "openrail", r"openrail"),
    ("openrail", "responsible ai", rf"responsible ai {_LICENSE}"),
    ("odbl-1.0", "database open", rf"open database {_LICENSE}"),
    ("ogl", "government open", rf"open government {_LICENSE}"),
    ("etalab", "ouverte licence", r"licence ouverte"),
    ("opl", "publication open", rf"open publication {_LICENSE}"),
    ("free-art", "art", rf"free art {_LICENSE}|licence art libre"),
    ("creative-commons", "creative commons", r"creative commons"),
]

# Statements that reserve or waive rights without naming a license.
_STATEMENT_RULES = [
    ("reserved", "reserved rights", r"all rights (?:are )?reserved"),
    ("reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("reserved", "droits tous", r"tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "reservados derechos",
        r"todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados direitos", r"todos os direitos reservados"),
    ("reserved", "riservati", r"tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("reserved", "reproduced part", r"no part of this \w+ may be reproduced"),
    (
        "reserved",
        "redistributed broadcast",
        r"may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "proprietary confidential",
        r"proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\w+ ){0,10}?prohibited",
    ),
    ("proprietary", "agreement user", rf"end user {_LICENSE} agreement"),
    ("proprietary", "licensed sold", r"is licensed not sold"),
    (
        "non-commercial",
        "only",
        rf"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial not",
        r"not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "research-only",
        "only",
        r"for (?:academic|research|educational) (?:use|purposes) only",
    ),
    (
        "no-training",
        "not used",
        r"not be used (?:to train|for training) (?:\w+ ){0,3}?(?:ai|models|intelligence)",
    ),
    ("no-training", "mining reserved", r"text and data mining (?:\w+ ){0,8}?reserved"),
    (
        "public-domain",
        "domain public",
        r"(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", r"ist gemeinfrei"),
    ("public-domain", "domaine", r"dans le domaine public"),
    ("public-domain", "dominio", r"(?:de|en el) dominio público"),
    ("public-domain", "copyright known", r"no known copyright restrictions"),
    ("crown-copyright", "crown copyright", r"crown copyright"),
]

# Standalone license abbreviations and copyright notices.
_HINT_RULES = [
    ("agpl", "agpl", r"agpl"),
    ("lgpl", "lgpl", r"lgpl"),
    ("gpl", "gpl", r"gpl"),
    ("gfdl", "gfdl", r"gfdl"),
    ("eupl", "eupl", r"eupl"),
    ("cddl", "cddl", r"cddl"),
    ("cecill", "cecill", r"cecill"),
    ("sspl-1.0", "sspl", r"sspl"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", r"© (?:19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich", r"urheberrechtlich geschützt"),
    ("some-rights-reserved", "reserved some", r"some rights reserved"),
]

_RULES_BY_PRIORITY = {
    100: _FALSE_POSITIVE_RULES,
    95: _LICENSE_TEXT_RULES,
    90: _EXACT_NAME_RULES,
    75: _GENERIC_NAME_RULES,
    60: _STATEMENT_RULES,
    35: _HINT_RULES,
}
RULES = tuple(
    Rule(*rule, priority)
    for priority, rules in _RULES_BY_PRIORITY.items()
    for rule in rules
)
