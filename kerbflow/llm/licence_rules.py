"""Licence sentence patterns, and the rules that map sequences of them to licences.

Patterns apply to normalised sentences: lower case, American spelling of "license", and single
spaces in place of all punctuation, so that "Version 2.0" becomes "version 2 0".
"""

# Prefilter: every known sentence contains one of these in lower case. Other sentences are skipped.
KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "warrant",
    "liable",
    "under",
    "domain",
    "advertising",
    "misrepresented",
    "©",
)

_LICENSED_UNDER = (
    r"(?<!not )(?<!never )(?<!no longer )(?:(?:licensed|released|distributed|published|available"
    r"|provided|shared|modify it)(?: to you)? under(?: the terms(?: and conditions)? of)?"
    r"(?: the| an?)?|spdx license identifier|^license)"
)
_PUBLISHER = "(?: as published by the free software foundation)?"
_VERSION = f"(?: license)?{_PUBLISHER}(?: either)? ?(?:version |v ?)?"
_GPL = r"(?:gnu general public|(?:gnu )?gpl)"
_LGPL = r"(?:gnu (?:lesser|library) general public|(?:gnu )?lgpl)"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"

# Regex per sentence id. If two matches start at the same word, the earlier entry takes precedence.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:copyright |c )?(?:19|20)\d\d",
    "RightsReserved": "all rights reserved",
    "AsIs": "(?:software|work|program) is provided .{0,80}?as is",
    "NoLiability": "in no event (?:shall|will) .{0,120}?liable",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibAltered": "altered source versions must be plainly marked as such",
    "Unlicense": "free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?:is|released|dedicated|placed) (?:in|into|to) the public domain",
    "Mpl": f"(?:{_LICENSED_UNDER}|subject to the terms of the) (?:mozilla public license|mpl)",
    "Mit": f"{_LICENSED_UNDER} mit",
    "Isc": f"{_LICENSED_UNDER} isc",
    "Apache2": f"{_LICENSED_UNDER} apache(?: software)?{_VERSION}2",
    "Bsd3": f"{_LICENSED_UNDER} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "Bsd2": f"{_LICENSED_UNDER} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Agpl3": f"{_LICENSED_UNDER} (?:gnu affero general public|(?:gnu )?agpl){_VERSION}3",
    "Lgpl3": f"{_LICENSED_UNDER} {_LGPL}{_VERSION}3",
    "Lgpl21": f"{_LICENSED_UNDER} {_LGPL}{_VERSION}2 1",
    "Gpl3": f"{_LICENSED_UNDER} {_GPL}{_VERSION}3",
    "Gpl2": f"{_LICENSED_UNDER} {_GPL}{_VERSION}2",
    "Gpl": f"{_LICENSED_UNDER} {_GPL}",
    "Gfdl": f"{_LICENSED_UNDER} (?:gnu free documentation license|gfdl)",
    "OrLater": r"or (?:at your option )?any later version|(?<=\d )or later",
    "Cc0": f"{_LICENSED_UNDER} (?:creative commons )?(?:cc0|zero)",
    "CcByNcNd": f"{_LICENSED_UNDER} {_CC_BY} {_NC} {_ND}",
    "CcByNcSa": f"{_LICENSED_UNDER} {_CC_BY} {_NC} {_SA}",
    "CcByNc": f"{_LICENSED_UNDER} {_CC_BY} {_NC}",
    "CcByNd": f"{_LICENSED_UNDER} {_CC_BY} {_ND}",
    "CcBySa": f"{_LICENSED_UNDER} {_CC_BY} {_SA}",
    "CcBy": f"{_LICENSED_UNDER} {_CC_BY}",
    "Version4": "(?<=[a-z] )4 0",
    "OtherGrant": "(?<!not )(?<!never )(?<!no longer )(?:licensed under|spdx license identifier)",
}

# Licence categories, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# (name, terms, sentence id) for licences with an optional "or later" or version suffix.
_GNU_RULES = (
    ("AGPL-3.0", "copyleft", "Agpl3"),
    ("LGPL-3.0", "copyleft", "Lgpl3"),
    ("LGPL-2.1", "copyleft", "Lgpl21"),
    ("GPL-3.0", "copyleft", "Gpl3"),
    ("GPL-2.0", "copyleft", "Gpl2"),
)
_CREATIVE_COMMONS_RULES = (
    ("CC-BY-NC-ND", "restricted", "CcByNcNd"),
    ("CC-BY-NC-SA", "restricted", "CcByNcSa"),
    ("CC-BY-NC", "restricted", "CcByNc"),
    ("CC-BY-ND", "restricted", "CcByNd"),
    ("CC-BY-SA", "copyleft", "CcBySa"),
    ("CC-BY", "permissive", "CcBy"),
)

# (name, terms, sentence id sequence) for each licence; "?" marks an optional sentence.
# Rules apply in order, and each consumes the sentences it matches so later rules cannot reuse them.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    ("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    ("MIT", "permissive", "MitGrant MitNotice AsIs? NoLiability?"),
    ("MIT-0", "permissive", "MitGrant AsIs NoLiability?"),
    ("ISC", "permissive", "IscGrant AsIs NoLiability?"),
    ("Zlib", "permissive", "AsIs? NoLiability? ZlibGrant ZlibOrigin ZlibAltered"),
    *(
        (f"{name}-or-later", terms, f"{grant} OrLater")
        for name, terms, grant in _GNU_RULES
    ),
    *_GNU_RULES,
    ("GPL", "copyleft", "Gpl OrLater?"),
    ("GFDL", "copyleft", "Gfdl"),
    ("MPL", "copyleft", "Mpl"),
    *(
        (f"{name}-4.0", terms, f"{grant} Version4")
        for name, terms, grant in _CREATIVE_COMMONS_RULES
    ),
    *_CREATIVE_COMMONS_RULES,
    ("Apache-2.0", "permissive", "Apache2"),
    ("BSD-3-Clause", "permissive", "Bsd3"),
    ("BSD-2-Clause", "permissive", "Bsd2"),
    ("MIT", "permissive", "Mit"),
    ("ISC", "permissive", "Isc"),
    ("CC0-1.0", "public_domain", "Cc0"),
    ("Unlicense", "public_domain", "Unlicense"),
    ("Public-Domain", "public_domain", "PublicDomain"),
    ("Unknown", "unknown", "OtherGrant|MitGrant|IscGrant|BsdGrant|ZlibGrant"),
    ("All-Rights-Reserved", "proprietary", "RightsReserved"),
)

# Optional copyright notice before a licence. Its "all rights reserved" is not reported separately.
OPENING_NOTICE = "Copyright RightsReserved"
