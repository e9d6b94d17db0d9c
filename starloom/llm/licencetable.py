"""What licence recognition knows: licence names, their notices, sentences of licence texts, and rules.

Entries are plain text.  Case, punctuation, line breaks and the word "version"
before a number don't matter.  ``[a|b]`` stands for either text, of which one
may be empty, and ``{name}`` for a free name of up to forty words.
"""

from __future__ import annotations

_WEB = "[https://|http://|] [www.|]"
_LATER = ("[or later|or newer|or any later version|or at your option any later version"
          "|or at your option any later|and later|and above]")
_FOUNDATION = "as published by the Free Software Foundation"


def _gnu(licence: str, short: str, long: str, version: str) -> dict[str, tuple[str, ...]]:
    """Names of one version of a GNU licence, alone and with all later ones."""
    number = version.removesuffix(".0") + ("[.0|]" if version.endswith(".0") else "")
    full = f"{long} [{short}|]"
    names = (f"{full} version {number}", f"[GNU|] {short} [license|] version {number}",
             f"version {number} of the {full}", f"version {number} of the [GNU|] {short}")
    notices = (f"{full} {_FOUNDATION} [either|] version {number} [of the license|]",
               f"{full} version {number} {_FOUNDATION}", f"version {number} of the {full} {_FOUNDATION}")
    names += (f"{_WEB} gnu.org/licenses/{short}-{version}",)
    return {f"{licence}-{version}": tuple(f"{n} [only|]" for n in (*names, *notices)),
            f"{licence}-{version}-or-later": tuple(f"{n} {_LATER}" for n in (*names, *notices))}


_CC_WORDS = {"BY": "Attribution", "SA": "[ShareAlike|Share Alike]", "NC": "[NonCommercial|Non Commercial]",
             "ND": "[NoDerivatives|NoDerivs|No Derivatives|No Derivs]"}
_CC_TERMS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _creative_commons(terms: str, version: str) -> tuple[str, ...]:
    words = " ".join(_CC_WORDS[t] for t in terms.split("-"))
    return (f"[CC|Creative Commons] {terms} {version}", f"{_WEB} creativecommons.org/licenses/{terms}/{version}",
            f"[Creative Commons|CC] {words} {version}", f"[Creative Commons|CC] {words} [License|] [CC|] {terms} {version}")


#: Names of each licence, as they follow a phrase of LEADS.
NAMES = {
    "MIT": ("MIT [License|]", "[MIT|] Expat License", f"{_WEB} opensource.org/[license|licenses]/MIT"),
    "MIT-0": ("MIT-0", "MIT No Attribution [License|]"),
    "ISC": ("ISC [License|]",),
    "0BSD": ("0BSD [License|]", "BSD Zero Clause License", "Zero-Clause BSD [License|]"),
    "BSD-2-Clause": ("BSD 2-Clause [Simplified|] [License|]", "[2|two]-clause BSD [License|]",
                     "[Simplified BSD|FreeBSD] License"),
    "BSD-3-Clause": ("BSD 3-Clause [New or Revised|New|Revised|] [License|]", "[3|three]-clause BSD [License|]",
                     "[New|Modified|Revised] BSD License"),
    "BSD-3-Clause-Clear": ("BSD 3-Clause Clear [License|]",),
    "BSD-4-Clause": ("BSD 4-Clause [Original or Old|] [License|]", "[4|four]-clause BSD [License|]",
                     "Original BSD License"),
    "Apache-1.1": ("Apache [Software|] License version 1.1", "Apache 1.1 [License|]"),
    "Apache-2.0": ("Apache [Software|] License version 2[.0|]", "Apache version 2[.0|] [License|]", "ASL version 2[.0|]",
                   f"{_WEB} apache.org/licenses/LICENSE-2.0"),
    **_gnu("GPL", "GPL", "[GNU|] General Public License", "1.0"),
    **_gnu("GPL", "GPL", "[GNU|] General Public License", "2.0"),
    **_gnu("GPL", "GPL", "[GNU|] General Public License", "3.0"),
    **_gnu("LGPL", "LGPL", "[GNU|] [Lesser|Library] General Public License", "2.0"),
    **_gnu("LGPL", "LGPL", "[GNU|] [Lesser|Library] General Public License", "2.1"),
    **_gnu("LGPL", "LGPL", "[GNU|] Lesser General Public License", "3.0"),
    **_gnu("AGPL", "AGPL", "[GNU|] Affero General Public License", "3.0"),
    "MPL-1.1": ("Mozilla Public License version 1.1", "MPL version 1.1"),
    "MPL-2.0": ("Mozilla Public License [MPL|] version 2[.0|]", "MPL version 2[.0|]"),
    "EPL-1.0": ("Eclipse Public License [EPL|] version 1[.0|]", "EPL version 1[.0|]"),
    "EPL-2.0": ("Eclipse Public License [EPL|] version 2[.0|]", "EPL version 2[.0|]"),
    "CDDL-1.0": ("Common Development and Distribution License [CDDL|] version 1.0", "CDDL version 1.0"),
    "EUPL-1.2": ("European Union Public [License|Licence] [EUPL|] version 1.2", "EUPL version 1.2"),
    "BSL-1.0": ("Boost Software License [version 1.0|]", "Boost License [version 1.0|]", "BSL-1.0"),
    "Zlib": ("zlib [License|]", "zlib/libpng License"),
    "Artistic-2.0": ("Artistic License version 2[.0|]", "Artistic-2.0"),
    "OFL-1.1": ("[SIL|] Open Font License [OFL|] version 1.1", "[SIL|] OFL version 1.1"),
    "PostgreSQL": ("PostgreSQL License",),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
    "Unlicense": ("Unlicense [License|]",),
    "CC0-1.0": ("[Creative Commons|] CC0 [License|] [version 1.0|] [Universal|]",
                "Creative Commons Zero [License|] [version 1.0|] [Universal|]",
                f"{_WEB} creativecommons.org/publicdomain/zero/1.0"),
    **{f"CC-{t}-{v}": _creative_commons(t, v) for t in _CC_TERMS for v in _CC_VERSIONS},
}

#: Phrases that a licence's name follows in a notice.
LEADS = (
    "[licensed|released|distributed|redistributed|available|published|provided|offered|shared|issued] [to you|] under",
    "is free software you [can|may] redistribute it and/or modify it under",
    "[subject to|governed by|covered by]",
    "SPDX-License-Identifier",
    "license field",
)

#: Sentences of licence texts and of notices that don't name their licence after a phrase of LEADS.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice [(including the next paragraph)|] shall be "
                  "included in all copies or substantial portions of the Software.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                   "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                   "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                   "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                   "furnished to do so.",
    "mit-choice": "MIT license (LICENSE-MIT",
    "isc-grant": "Permission to use, copy, modify, [and/or|and] distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this permission notice "
                 "appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following "
                  "[acknowledgement|acknowledgment]: This product includes software developed by",
    "bsd-endorse": "[Neither the name of {name} nor the names of {name} may|Neither the names of {name} nor the names "
                   "of {name} may|Neither {name} nor the names of {name} may|The name of {name} may not|The names of "
                   "{name} may not] be used to endorse or promote products derived from this software without "
                   "specific prior written permission.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                   "the software and accompanying documentation covered by this license (the \"Software\") to use, "
                   "reproduce, display, distribute, execute, and transmit the Software",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "zlib-origin": "The origin of this software must not be misrepresented;",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-waiver": "To the extent possible under law, {name} [has|have] waived all copyright and related or neighboring "
                  "rights to",
    # Stands in section 13 of the GPL and the AGPL, and licenses nothing.
    "gnu-combined": "with a work licensed under version 3 of the GNU [Affero|] General Public License into a single "
                    "combined work",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
}

#: Licences by the sentences that must follow one another; where several fit, the first listed wins.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-choice",)),
    ("MIT-0", ("mit-0-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("GPL-2.0", ("gpl-2-title",)),
    ("GPL-3.0", ("gpl-3-title",)),
    ("LGPL-2.1", ("lgpl-2.1-title",)),
    ("LGPL-3.0", ("lgpl-3-title",)),
    ("AGPL-3.0", ("agpl-3-title",)),
)
