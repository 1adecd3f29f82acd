"""Licence detection with ordered signature rules.

A rule is a regular expression over a text's lower-case words, with keywords of which every match
holds one, so that the rule runs only on texts with such a keyword, and a priority. Rules know
licences by name, by SPDX identifier and by the wording of their texts and notices.

Overlaps are resolved by containment: a detection that lies within another of the same or a higher
priority is suppressed, so "GNU General Public License version 3" reports version 3 alone. Base
phrases are exempt and always reported.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.columns import LOWER, as_bytes, read, score_columns

# Phrases whose every place is reported, and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences by SPDX identifier: the keywords (divided by |) of which every form of the name holds
# one, and how the name reads in words.
LICENSES = {
    "GPL-1.0": ("gpl|general public license",
                r"(?:gnu )?(?:general public license|gpl)(?: version)? ?v? ?1(?: 0)?"),
    "GPL-2.0": ("gpl|general public license",
                r"(?:gnu )?(?:general public license|gpl)(?: version)? ?v? ?2(?: 0)?"),
    "GPL-3.0": ("gpl|general public license",
                r"(?:gnu )?(?:general public license|gpl)(?: version)? ?v? ?3(?: 0)?"),
    "LGPL-2.0": ("lgpl|general public license",
                 r"(?:(?:gnu )?(?:library|lesser) general public license|(?:gnu )?lgpl)"
                 r"(?: version)? ?v? ?2(?: 0)?"),
    "LGPL-2.1": ("lgpl|general public license",
                 r"(?:(?:gnu )?lesser general public license|(?:gnu )?lgpl)"
                 r"(?: version)? ?v? ?2 1"),
    "LGPL-3.0": ("lgpl|general public license",
                 r"(?:(?:gnu )?lesser general public license|(?:gnu )?lgpl)"
                 r"(?: version)? ?v? ?3(?: 0)?"),
    "AGPL-3.0": ("agpl|affero",
                 r"(?:gnu )?(?:affero general public license|agpl)(?: version)? ?v? ?3(?: 0)?"),
    "AGPL": ("affero", r"(?:gnu )?affero general public license"),
    "LGPL": ("general public license", r"(?:gnu )?(?:lesser|library) general public license"),
    "GFDL": ("free documentation", r"gnu free documentation license"),
    "GFDL-1.2": ("free documentation", r"gnu free documentation license(?: version)? 1 2"),
    "GFDL-1.3": ("free documentation", r"gnu free documentation license(?: version)? 1 3"),
    "Apache-1.0": ("apache", r"apache (?:software )?license(?: version)? 1 0"),
    "Apache-1.1": ("apache", r"apache (?:software )?license(?: version)? 1 1"),
    "Apache-2.0": ("apache", r"apache (?:software )?license(?: version)? 2(?: 0)?"),
    "MIT": ("mit", r"(?:the )?mit licen[cs]e"),
    "MIT-0": ("mit", r"mit no attribution(?: license)?"),
    "X11": ("x11", r"x11 licen[cs]e"),
    "ISC": ("isc", r"isc licen[cs]e"),
    "0BSD": ("bsd", r"(?:zero clause|0 clause) bsd(?: licen[cs]e)?"),
    "BSD-1-Clause": ("bsd", r"(?:bsd 1|1 clause bsd|bsd 1 clause)(?: licen[cs]e)?"),
    "BSD-2-Clause": ("bsd",
                     r"(?:(?:simplified bsd|freebsd) licen[cs]e|(?:2 clause bsd|bsd 2 clause(?: simplified)?)"
                     r"(?: licen[cs]e)?)"),
    "BSD-3-Clause": ("bsd", r"(?:(?:new|modified|revised) bsd licen[cs]e|(?:3 clause bsd|bsd 3 clause)"
                     r"(?: licen[cs]e)?)"),
    "BSD-4-Clause": ("bsd", r"(?:original bsd licen[cs]e|(?:4 clause bsd|bsd 4 clause)(?: licen[cs]e)?)"),
    "BSD": ("bsd", r"bsd licen[cs]e"),
    "MPL": ("mozilla", r"mozilla public license"),
    "MPL-1.0": ("mozilla", r"mozilla public license(?: version)? 1 0"),
    "MPL-1.1": ("mozilla|mpl", r"(?:mozilla public license|mpl)(?: version)? ?v? ?1 1"),
    "MPL-2.0": ("mozilla|mpl", r"(?:mozilla public license|mpl)(?: version)? ?v? ?2(?: 0)?"),
    "EPL-1.0": ("eclipse", r"eclipse public license(?: version)?(?: v)? ?1 0"),
    "EPL-2.0": ("eclipse", r"eclipse public license(?: version)?(?: v)? ?2 0"),
    "EPL": ("eclipse", r"eclipse public license"),
    "EUPL": ("european union", r"european union public licen[cs]e"),
    "EUPL-1.1": ("european union", r"european union public licen[cs]e(?: version)? 1 1"),
    "EUPL-1.2": ("european union", r"european union public licen[cs]e(?: version)? 1 2"),
    "CDDL-1.0": ("common development", r"common development and distribution license(?: version)?(?: 1 0)?"),
    "CDDL-1.1": ("common development", r"common development and distribution license(?: version)? 1 1"),
    "CPL-1.0": ("common public", r"common public license(?: version)?(?: 1 0)?"),
    "IPL-1.0": ("ibm", r"ibm public license(?: version)?(?: 1 0)?"),
    "BSL-1.0": ("boost", r"boost software license(?: version)?(?: 1 0)?"),
    "BUSL-1.1": ("business source", r"business source license(?: version)?(?: 1 1)?"),
    "SSPL-1.0": ("server side", r"server side public license(?: version)?(?: v?1)?"),
    "Elastic-2.0": ("elastic", r"elastic license(?: version)? 2(?: 0)?"),
    "Artistic-1.0": ("artistic", r"artistic license(?: version)? 1 0"),
    "Artistic-2.0": ("artistic", r"artistic license(?: version)? 2(?: 0)?"),
    "Zlib": ("zlib", r"zlib(?: libpng)? licen[cs]e"),
    "Libpng": ("libpng", r"libpng licen[cs]e"),
    "PSF-2.0": ("python", r"python software foundation license(?: version)?(?: 2)?"),
    "Python-2.0": ("python", r"python license(?: version)? 2(?: 0)?"),
    "PHP-3.0": ("php", r"php license(?: version)? 3 0"),
    "PHP-3.01": ("php", r"php license(?: version)? 3 01"),
    "Ruby": ("ruby", r"ruby licen[cs]e"),
    "Unlicense": ("unlicense", r"(?:the )?unlicense"),
    "WTFPL": ("what the fuck", r"do what the fuck you want to public license"),
    "CC0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "CC-BY-1.0": ("cc by", r"cc by 1 0"),
    "CC-BY-2.0": ("cc by", r"cc by 2 0"),
    "CC-BY-2.5": ("cc by", r"cc by 2 5"),
    "CC-BY-3.0": ("cc by", r"cc by 3 0"),
    "CC-BY-4.0": ("cc by", r"cc by 4 0"),
    "CC-BY-SA-2.0": ("cc by sa", r"cc by sa 2 0"),
    "CC-BY-SA-2.5": ("cc by sa", r"cc by sa 2 5"),
    "CC-BY-SA-3.0": ("cc by sa", r"cc by sa 3 0"),
    "CC-BY-SA-4.0": ("cc by sa", r"cc by sa 4 0"),
    "CC-BY-NC-3.0": ("cc by nc", r"cc by nc 3 0"),
    "CC-BY-NC-4.0": ("cc by nc", r"cc by nc 4 0"),
    "CC-BY-ND-4.0": ("cc by nd", r"cc by nd 4 0"),
    "CC-BY-NC-SA-4.0": ("cc by nc sa", r"cc by nc sa 4 0"),
    "CC-BY-NC-ND-4.0": ("cc by nc nd", r"cc by nc nd 4 0"),
    "ODbL-1.0": ("open database", r"open database license(?: version)?(?: 1 0)?"),
    "PDDL-1.0": ("public domain dedication", r"public domain dedication and license(?: 1 0)?"),
    "ODC-By-1.0": ("open data commons", r"open data commons attribution license(?: 1 0)?"),
    "OFL-1.1": ("open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    "AFL-3.0": ("academic free", r"academic free license(?: version)?(?: v)? ?3 0"),
    "OSL-3.0": ("open software", r"open software license(?: version)?(?: v)? ?3 0"),
    "MS-PL": ("microsoft", r"microsoft public license"),
    "MS-RL": ("microsoft", r"microsoft reciprocal license"),
    "NCSA": ("illinois", r"university of illinois(?: ncsa)? open source license"),
    "PostgreSQL": ("postgresql", r"postgresql licen[cs]e"),
    "OpenSSL": ("openssl", r"openssl licen[cs]e"),
    "Vim": ("vim", r"vim licen[cs]e"),
    "CECILL-2.1": ("cecill", r"cecill(?: free software license agreement)?(?: v?2 1)?"),
    "UPL-1.0": ("universal permissive", r"universal permissive license(?: v?1 0)?"),
    "CECILL-B": ("cecill b", r"cecill b(?: free software license agreement)?"),
    "CECILL-C": ("cecill c", r"cecill c(?: free software license agreement)?"),
    "AFL-2.1": ("academic free", r"academic free license(?: version)?(?: v)? ?2 1"),
    "OSL-2.1": ("open software", r"open software license(?: version)?(?: v)? ?2 1"),
    "APSL-2.0": ("apple public", r"apple public source license(?: version)?(?: 2 0)?"),
    "APL-1.0": ("adaptive public", r"adaptive public license(?: version)?(?: 1 0)?"),
    "BitTorrent-1.1": ("bittorrent", r"bittorrent open source license(?: version)?(?: 1 1)?"),
    "bzip2-1.0.6": ("bzip2", r"bzip2(?: and libbzip2)? licen[cs]e(?: v?1 0 6)?"),
    "CATOSL-1.1": ("computer associates", r"computer associates trusted open source license(?: 1 1)?"),
    "CC-BY-NC-2.0": ("cc by nc", r"cc by nc 2 0"),
    "CC-BY-NC-SA-3.0": ("cc by nc sa", r"cc by nc sa 3 0"),
    "CC-BY-NC-ND-3.0": ("cc by nc nd", r"cc by nc nd 3 0"),
    "CC-BY-ND-3.0": ("cc by nd", r"cc by nd 3 0"),
    "CC-PDDC": ("creative commons public domain", r"creative commons public domain dedication(?: and certification)?"),
    "CDLA-Permissive-2.0": ("community data", r"community data license agreement permissive(?: version)?(?: 2 0)?"),
    "CDLA-Sharing-1.0": ("community data", r"community data license agreement sharing(?: version)?(?: 1 0)?"),
    "CERN-OHL-P-2.0": ("cern", r"cern open hardware licence version 2 permissive"),
    "CERN-OHL-S-2.0": ("cern", r"cern open hardware licence version 2 strongly reciprocal"),
    "CERN-OHL-W-2.0": ("cern", r"cern open hardware licence version 2 weakly reciprocal"),
    "CNRI-Python": ("cnri", r"cnri (?:open source )?license agreement"),
    "CPAL-1.0": ("common public attribution", r"common public attribution license(?: version)?(?: 1 0)?"),
    "CUA-OPL-1.0": ("cua office", r"cua office public license(?: version)?(?: 1 0)?"),
    "curl": ("curl", r"curl licen[cs]e"),
    "ECL-2.0": ("educational community", r"educational community license(?: version)?(?: 2 0)?"),
    "EFL-2.0": ("eiffel", r"eiffel forum license(?: version)?(?: 2)?"),
    "ErlPL-1.1": ("erlang", r"erlang public license(?: version)?(?: 1 1)?"),
    "FTL": ("freetype", r"freetype (?:project )?licen[cs]e"),
    "GUST-Font-License": ("gust", r"gust font license"),
    "Hippocratic-2.1": ("hippocratic", r"hippocratic license(?: version)?(?: 2 1)?"),
    "IJG": ("independent jpeg", r"independent jpeg group licen[cs]e"),
    "ImageMagick": ("imagemagick", r"imagemagick licen[cs]e"),
    "Info-ZIP": ("info zip", r"info zip licen[cs]e"),
    "IPA": ("ipa font", r"ipa font license(?: agreement)?"),
    "LPL-1.02": ("lucent", r"lucent public license(?: version)?(?: 1 02)?"),
    "LPPL-1.3c": ("latex project", r"latex project public license(?: version)?(?: 1 3c?)?"),
    "MirOS": ("miros", r"miros licen[cs]e"),
    "MulanPSL-2.0": ("mulan", r"mulan permissive software license(?: version)?(?: v?2)?"),
    "NASA-1.3": ("nasa", r"nasa open source agreement(?: version)?(?: 1 3)?"),
    "NOSL": ("netizen", r"netizen open source license"),
    "NPL-1.1": ("netscape", r"netscape public license(?: version)?(?: 1 1)?"),
    "NPOSL-3.0": ("non profit open", r"non profit open software license(?: version)?(?: 3 0)?"),
    "OCLC-2.0": ("oclc", r"oclc research public license(?: version)?(?: 2 0)?"),
    "OGL-UK-3.0": ("open government", r"open government licence(?: version)?(?: v)? ?3 0"),
    "OLDAP-2.8": ("openldap", r"openldap public license(?: version)?(?: 2 8)?"),
    "Parity-7.0.0": ("parity", r"parity public license(?: version)?(?: 7 0 0)?"),
    "PolyForm-Noncommercial-1.0.0": ("polyform", r"polyform noncommercial license(?: version)?(?: 1 0 0)?"),
    "PolyForm-Small-Business-1.0.0": ("polyform", r"polyform small business license(?: version)?(?: 1 0 0)?"),
    "QPL-1.0": ("q public", r"q public license(?: version)?(?: 1 0)?"),
    "RPL-1.5": ("reciprocal public", r"reciprocal public license(?: version)?(?: 1 5)?"),
    "RPSL-1.0": ("realnetworks", r"realnetworks public source license(?: version)?(?: 1 0)?"),
    "SGI-B-2.0": ("sgi", r"sgi free software license b(?: version)?(?: 2 0)?"),
    "SimPL-2.0": ("simple public", r"simple public license(?: version)?(?: 2 0)?"),
    "SISSL": ("sun industry", r"sun industry standards source license"),
    "Sleepycat": ("sleepycat", r"sleepycat licen[cs]e"),
    "SPL-1.0": ("sun public", r"sun public license(?: version)?(?: 1 0)?"),
    "TCL": ("tcl", r"tcl tk licen[cs]e"),
    "Unicode-DFS-2016": ("unicode", r"unicode license agreement data files and software(?: 2016)?"),
    "Unicode-3.0": ("unicode", r"unicode license v3"),
    "W3C": ("w3c", r"w3c software(?: notice and| and document)? license"),
    "Watcom-1.0": ("watcom", r"sybase open watcom public license(?: version)?(?: 1 0)?"),
    "wxWindows": ("wxwindows", r"wxwindows library licen[cs]e"),
    "Zend-2.0": ("zend", r"zend engine license(?: version)?(?: 2 0)?"),
    "ZPL-2.1": ("zope", r"zope public license(?: version)?(?: 2 1)?"),
    "RAIL-M": ("rail", r"open ?rail(?: m| d)? licen[cs]e"),
    "Llama-2": ("llama", r"llama 2 community license(?: agreement)?"),
    "Llama-3": ("llama", r"llama 3(?: \d)? community license(?: agreement)?"),
}

# Wording by which a licence's text or notice is known without its title. Each begins with plain
# words, which are its keyword.
WORDING = [
    ("MIT", r"permission is hereby granted free of charge to any person obtaining a copy of this "
            r"software and associated documentation files(?: the software)? to deal in the software "
            r"without restriction"),
    ("MIT", r"the above copyright notice and this permission notice(?: including the next paragraph)? "
            r"shall be included in all copies or substantial portions of the software"),
    ("MIT-0", r"permission is hereby granted free of charge to any person obtaining a copy of this "
              r"software and associated documentation files(?: the software)? to deal in the software "
              r"without restriction including without limitation the rights to use copy modify merge "
              r"publish distribute sublicense and or sell copies of the software and to permit persons "
              r"to whom the software is furnished to do so the software is provided"),
    ("X11", r"except as contained in this notice the name of the x consortium shall not be used"),
    ("NCSA", r"to deal with the software without restriction including without limitation"),
    ("JSON", r"the software shall be used for good not evil"),
    ("ISC", r"permission to use copy modify and(?: or)? distribute this software for any purpose with "
            r"or without fee is hereby granted provided that the above copyright notice"),
    ("0BSD", r"permission to use copy modify and(?: or)? distribute this software for any purpose with "
             r"or without fee is hereby granted(?! provided)"),
    ("HPND", r"permission to use copy modify and distribute this software and its documentation for "
             r"any purpose(?: and)? without fee is hereby granted"),
    ("PostgreSQL", r"permission to use copy modify and distribute this software and its documentation "
                   r"for any purpose without fee and without a written agreement is hereby granted"),
    ("BSD-2-Clause", r"redistributions in binary form must reproduce the above copyright notice this "
                     r"list of conditions and the following disclaimer in the documentation and or "
                     r"other materials provided with the distribution(?! (?:[23] )?(?:neither|the names?"
                     r"|all advertising))"),
    ("BSD-3-Clause", r"neither the names? of (?:[^ ]+ ){1,20}(?:may|to) be used to endorse or promote "
                     r"products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", r"all advertising materials mentioning features or use of this software must "
                     r"display the following acknowledge?ment"),
    ("Apache-1.1", r"the end user documentation included with the redistribution if any must include "
                   r"the following acknowledg(?:e)?ment"),
    ("Apache-2.0", r"licensed under the apache license version 2 0 the license you may not use this "
                   r"file except in compliance with the license"),
    ("Apache-2.0", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge "
                   r"royalty free irrevocable copyright license"),
    ("GPL-2.0", r"under the terms of the gnu general public license as published by the free software "
                r"foundation(?: either)? version 2"),
    ("GPL-3.0", r"under the terms of the gnu general public license as published by the free software "
                r"foundation(?: either)? version 3"),
    ("GPL-2.0", r"the licenses for most software are designed to take away your freedom to share and "
                r"change it by contrast the gnu general public license is intended"),
    ("GPL-3.0", r"the gnu general public license is a free copyleft license for software and other "
                r"kinds of works"),
    ("LGPL-2.0", r"under the terms of the gnu library general public license as published by the free "
                 r"software foundation(?: either)? version 2"),
    ("LGPL-2.1", r"under the terms of the gnu lesser general public license as published by the free "
                 r"software foundation(?: either)? version 2 1"),
    ("LGPL-3.0", r"under the terms of the gnu lesser general public license as published by the free "
                 r"software foundation(?: either)? version 3"),
    ("LGPL-3.0", r"this version of the gnu lesser general public license incorporates the terms and "
                 r"conditions of version 3 of the gnu general public license"),
    ("AGPL-3.0", r"under the terms of the gnu affero general public license as published by the free "
                 r"software foundation(?: either)? version 3"),
    ("AGPL-3.0", r"the gnu affero general public license is a free copyleft license for software and "
                 r"other kinds of works specifically designed to ensure cooperation with the community"),
    ("GFDL-1.2", r"permission is granted to copy distribute and or modify this document under the terms "
                 r"of the gnu free documentation license version 1 2"),
    ("GFDL-1.3", r"permission is granted to copy distribute and or modify this document under the terms "
                 r"of the gnu free documentation license version 1 3"),
    ("MPL-1.1", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("MPL-2.0", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("EPL-1.0", r"the accompanying program is provided under the terms of this eclipse public license "
                r"agreement(?! v)"),
    ("EPL-2.0", r"this program and the accompanying materials are made available under the terms of the "
                r"eclipse public license(?: v)? 2 0"),
    ("CPL-1.0", r"the accompanying program is provided under the terms of this common public license"),
    ("IPL-1.0", r"the accompanying program is provided under the terms of this ibm public license"),
    ("CDDL-1.0", r"the contents of this file are subject to the terms of the common development and "
                 r"distribution license"),
    ("BSL-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a "
                r"copy of the software and accompanying documentation covered by this license"),
    ("Zlib", r"altered source versions must be plainly marked as such and must not be misrepresented as "
             r"being the original software"),
    ("Zlib", r"the origin of this software must not be misrepresented you must not claim that you wrote "
             r"the original software"),
    ("Libpng", r"the origin of this source code must not be misrepresented"),
    ("Unlicense", r"this is free and unencumbered software released into the public domain"),
    ("WTFPL", r"you just do what the fuck you want to"),
    ("Beerware", r"if we meet some day and you think this stuff is worth it you can buy me a beer"),
    ("CC0-1.0", r"the person who associated a work with this deed has dedicated the work to the public "
                r"domain"),
    ("CC-BY-3.0", r"creative commons attribution 3 0"),
    ("CC-BY-4.0", r"creative commons attribution 4 0"),
    ("CC-BY-SA-3.0", r"creative commons attribution share ?alike(?: license)? 3 0"),
    ("CC-BY-SA-4.0", r"creative commons attribution share ?alike(?: license)? 4 0"),
    ("CC-BY-NC-4.0", r"creative commons attribution non ?commercial(?: license)? 4 0"),
    ("CC-BY-ND-4.0", r"creative commons attribution no ?deriv(?:ative)?s(?: license)? 4 0"),
    ("CC-BY-NC-SA-4.0", r"creative commons attribution non ?commercial share ?alike(?: license)? 4 0"),
    ("CC-BY-NC-ND-4.0", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"
                        r"(?: license)? 4 0"),
    ("OFL-1.1", r"permission is hereby granted free of charge to any person obtaining a copy of the font "
                r"software"),
    ("UPL-1.0", r"subject to the condition set forth below permission is hereby granted to any person "
                r"obtaining a copy of this software associated documentation and or data"),
    ("OpenSSL", r"this product includes software developed by the openssl project"),
    ("PHP-3.01", r"this product includes php software freely available from"),
    ("PSF-2.0", r"psf hereby grants licensee a nonexclusive royalty free world ?wide license"),
    ("EUPL-1.2", r"licensed under the eupl(?: version| v)? ?1 2"),
    ("BUSL-1.1", r"the licensor hereby grants you the right to copy modify create derivative works "
                 r"redistribute and make non production use of the licensed work"),
    ("Elastic-2.0", r"you may not provide the software to third parties as a hosted or managed service"),
    ("MS-PL", r"this license governs use of the accompanying software if you use the software you accept "
              r"this license"),
    ("Artistic-2.0", r"this license establishes the terms under which a given free software package may "
                     r"be copied modified distributed and or redistributed"),
]

# Abbreviations that are a licence wherever something is "under" them.
ABBREVIATED = [
    ("GPL", "gpl|general public license", r"(?:gnu )?(?:general public license|gpl)"),
    ("LGPL", "lgpl", r"(?:gnu )?lgpl"),
    ("AGPL", "agpl", r"(?:gnu )?agpl"),
    ("GFDL", "gfdl", r"(?:gnu )?gfdl"),
    ("MPL", "mpl", r"mpl"),
    ("EPL", "epl", r"epl"),
    ("EUPL", "eupl", r"eupl"),
]

# Plain English, and names of products and places: a licence only after words such as "licensed
# under", or between "under" and "license".
GRANTED = [
    ("BSD", "bsd", r"bsd"),
    ("MIT", "mit", r"mit"),
    ("ISC", "isc", r"isc"),
    ("Apache", "apache", r"apache"),
    ("Apache-2.0", "apache", r"apache(?: version)? ?v? ?2(?: 0)?"),
    ("AFL", "academic free", r"academic free license"),
    ("OSL", "open software", r"open software license"),
    ("OGL-UK", "open government", r"open government licence"),
    ("Artistic", "artistic", r"artistic license"),
    ("Python", "python", r"python license"),
    ("CC-BY-SA", "cc by sa|creative commons", r"(?:cc by sa|creative commons attribution share ?alike)"),
    ("CC-BY-NC", "cc by nc|creative commons", r"(?:cc by nc|creative commons attribution non ?commercial)"),
    ("CC-BY-ND", "cc by nd|creative commons", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)"),
    ("CC-BY", "cc by|creative commons", r"(?:cc by|creative commons attribution)"),
    ("CC", "creative commons", r"creative commons"),
]

GRANT = r"(?:licen[cs]ed|released|distributed|available|published)"
UNDER = r"under (?:an? |the )?(?:terms of (?:the )?)?"

# How a licence may be stated: priority, confidence and the words around its name.
FORMS = {
    "name": (1, 0.6, r"{name}"),
    "notice": (2, 0.9, f"(?:{GRANT} )?{UNDER}" r"{name}"),
    "identifier": (3, 1.0, r"spdx license identifier {identifier}"),
}

# Every rule needs one of these; most texts hold none and are done after this look.
GATES = (b"licen", b"spdx", b"cc by", b"cc0", b"gpl", b" mpl", b"bsd", b"attribution", b"cecill",
         b"eupl", b" epl", b"gfdl", b"ed under ", b"able under ", b"nasa open source", b"dedication",
         b"clause", b"software", b"source code", b"what the fuck", b"public domain", b"buy me a beer",
         b"x consortium", b"redistribution")

_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
ONLY_WORDS = bytes(32 if _WORD.match(LOWER[b:b + 1]) else LOWER[b] for b in range(256))


def signature_rules() -> list[tuple]:
    """All rules in order: (label, keywords, pattern, priority, confidence, base)."""
    rules = [(label, phrase, re.escape(phrase), 0, 0.5, True)
             for phrase, label in BASE_PHRASES.items()]
    for label, (keyword, name) in LICENSES.items():
        identifier = re.sub(r"[^0-9a-z]+", " ", label.lower())
        for form, (priority, confidence, pattern) in FORMS.items():
            rules.append((label.lower(), "spdx" if form == "identifier" else keyword,
                          pattern.format(name=name, identifier=identifier),
                          priority, confidence, False))
    rules += [(label.lower(), keyword, f"(?:{GRANT} )?{UNDER}{name}(?: licen[cs]e)?", 2, 0.9, False)
              for label, keyword, name in ABBREVIATED]
    rules += [(label.lower(), keyword,
               f"(?:{GRANT} {UNDER}{name}(?: licen[cs]e)?|{UNDER}{name} licen[cs]e)", 2, 0.9, False)
              for label, keyword, name in GRANTED]
    rules += [(label.lower(), re.match(r"[0-9a-z ]+(?!\?)", pattern)[0], pattern, 2, 0.9, False)
              for label, pattern in WORDING]
    return rules


class LicenseScanner:
    """The compiled rules, grouped by keywords."""

    def __init__(self):
        self.by_keywords: dict[tuple, list] = {}
        for order, (label, keywords, pattern, priority, confidence, base) in enumerate(
                signature_rules()):
            found = re.compile(rb"(?<= )(?:" + pattern.encode() + rb")(?= )").finditer
            self.by_keywords.setdefault(tuple(keywords.encode().split(b"|")), []).append(
                (order, label, found, priority, confidence, base))

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Number of words, and detections (label, first word, end word, confidence, base)."""
        words = text.translate(ONLY_WORDS).split()
        line = b" " + b" ".join(words) + b" "
        if not any(g in line for g in GATES):
            return len(words), []
        found = []
        for keywords, rules in self.by_keywords.items():
            if not any(k in line for k in keywords):
                continue
            for order, label, matches, priority, confidence, base in rules:
                at = passed = 0
                for m in matches(line):
                    passed += line.count(b" ", at, m.start())
                    at = m.start()
                    found.append((passed - 1, passed + m[0].count(b" "), priority, order, label,
                                  confidence, base))
        return len(words), self._resolve(found)

    @staticmethod
    def _resolve(found: list[tuple]) -> list[tuple]:
        """Drop detections that lie within another of at least their priority."""
        found.sort(key=lambda d: (d[0], -d[1], -d[2], d[3]))
        furthest = [0] * (1 + max(p for p, _, _ in FORMS.values()))
        kept = []
        for start, end, priority, _, label, confidence, base in found:
            if base or max(furthest[priority:]) < end:
                kept.append((label, start, end, confidence, base))
            if not base:
                furthest[priority] = max(furthest[priority], end)
        return kept


def detect_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text column, with ``n_words`` and ``detections``: label, first word,
    end word (exclusive), confidence, and whether a base phrase was found, in text order.

    Null texts count as empty: no words, no detections. Rows are handled one by one, so
    repeated rows give repeated results; input columns called like the new ones are replaced.
    """
    def setup():
        scanner = LicenseScanner()
        names = ("label", "start", "end", "confidence", "base")

        def compute(texts):
            scanned = [scanner.scan(t) for t in as_bytes(texts)]
            return [[n for n, _ in scanned],
                    [[dict(zip(names, d)) for d in found] for _, found in scanned]]
        return compute
    return score_columns(df, text, "n_words long, detections array<struct<label: string, "
                                   "start: long, end: long, confidence: double, base: boolean>>",
                         setup)


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document: base phrases, all labels and a confidence."""
    return detect_licenses(read(spark, data_dir, "documents").select("doc_id", "text")).selectExpr(
        "doc_id", "n_words",
        "cast(size(filter(detections, d -> d.base)) as long) n_base",
        "array_min(transform(filter(detections, d -> d.base), d -> d.start)) first_word",
        "array_max(transform(filter(detections, d -> d.base), d -> d.start)) last_word",
        "array_join(array_sort(array_distinct(transform(filter(detections, d -> d.base), "
        "d -> d.label))), ',') base_labels",
        "array_join(array_sort(array_distinct(transform(detections, d -> d.label))), ',') labels",
        "coalesce(array_max(transform(detections, d -> d.confidence)), 0D) score")
