"""Signature rules of licence notices.

A rule is a line ``label | keyword | pattern``.  Patterns match whole words of a
normalised text: ASCII letters in lower case, one space for everything else.
A rule is tried only on texts that hold its keyword.  The tiers are in order of
priority: a match inside a match of the same or an earlier tier is dropped.
"""

from __future__ import annotations

from typing import NamedTuple

# Notices that are always reported.
NOTICES = """
mit | license | under the mit license
apache-2 | license | apache license version 2
cc-by-nc | cc by nc | cc by nc
"""

# Sentences taken from licence texts and grants.
TEXTS = """
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | permission | the above copyright notice and this permission notice shall be included in all copies
mit-0 | permission | permission is hereby granted free of charge .{0,400}without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd | permission | permission to use copy modify and distribute this software and its documentation for any purpose
bsd-2 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4 | advertising | all advertising materials mentioning features or use of this software must display
bsl-1 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib | altered | altered source versions must be plainly marked as such
zlib | misrepresented | the origin of this software must not be misrepresented
apache-2 | license | licensed under the apache license version 2( 0)? the license you may not use this file except in compliance
apache-2 | license | you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-1.1 | apache | the names apache and apache software foundation must not be used to endorse
gpl | gnu | you can redistribute it and or modify it under the terms of the gnu general public license
gpl-2 | gnu | gnu general public license as published by the free software foundation either version 2
gpl-2 | gnu | gnu general public license version 2 as published by the free software foundation
gpl-3 | gnu | gnu general public license as published by the free software foundation either version 3
lgpl | gnu | you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
lgpl-2 | gnu | gnu library general public license as published by the free software foundation either version 2
lgpl-2.1 | gnu | gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3 | gnu | gnu lesser general public license as published by the free software foundation either version 3
agpl-3 | gnu | gnu affero general public license as published by the free software foundation either version 3
gfdl | gnu | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
epl-1 | eclipse | made available under the terms of the eclipse public license v1 0
epl-2 | eclipse | made available under the terms of the eclipse public license (v )?2 0
cddl-1 | license | subject to the terms of the common development and distribution license
cpl-1 | license | made available under the terms of the common public license v1 0
ms-pl | microsoft | this license governs use of the accompanying software if you use the software you accept this license
unlicense | public domain | this is free and unencumbered software released into the public domain
cc0 | public domain | dedicated all copyright and related and neighboring rights to this software to the public domain
cc0 | waive | to the extent possible under law .{0,120}waived all copyright
wtfpl | public license | you just do what the (fuck|f) you want to
artistic-2 | artistic | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed .{0,80}artistic
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
ofl-1.1 | font | the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
python-2 | python | this license agreement is between the python software foundation
postgresql | permission | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
openssl | openssl | this product includes software developed by the openssl project
unicode | unicode | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
curl | permission | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
beerware | beer | as long as you retain this notice you can do whatever you want with this stuff
php-3 | php | this source file is subject to version 3 0(1)? of the php license
ruby | ruby | you can redistribute it and or modify it under either the terms of the (gpl|2 clause bsdl)
vim | vim | there are no restrictions on distributing unmodified copies of vim
proprietary | confidential | this (software|document|file) is (the )?confidential and proprietary
proprietary | permission | (may not|no part of this .{0,40}may) be reproduced .{0,120}without (the )?(prior )?(written )?permission
proprietary | license | this software is licensed not sold
commercial | license | use of this software is governed by the (commercial|end user) license agreement
"""

# Names and versions in notices.
NAMES = """
mit | license | (released|licensed|available|distributed|published|provided) under (the )?(terms of the )?mit license
mit | license | mit license( mit)?
mit | license | expat license
mit-0 | attribution | mit no attribution
apache-2 | license | apache (software )?license (version |v )?2( 0)?
apache-2 | license | apache 2( 0)? license
apache-1.1 | license | apache (software )?license (version |v )?1 1
apache-1 | license | apache (software )?license (version |v )?1 0
apache | license | apache (software )?license
bsd-2 | bsd | (simplified|freebsd|2 clause|two clause) bsd( license)?
bsd-2 | bsd | bsd 2 clause( simplified)?( license)?
bsd-3 | bsd | (new|revised|modified|3 clause|three clause) bsd( license)?
bsd-3 | bsd | bsd 3 clause( new or revised)?( license)?
bsd-4 | bsd | (original|old|4 clause|four clause) bsd( license)?
bsd-4 | bsd | bsd 4 clause( original or old)?( license)?
bsd | bsd | bsd (style )?license
0bsd | bsd | (zero clause bsd|bsd zero clause)( license)?
gpl-1 | gnu | gnu general public license (version |v )1( 0)?
gpl-2 | gnu | gnu general public license (version |v )?2( 0)?( or later)?
gpl-3 | gnu | gnu general public license (version |v )?3( 0)?( or later)?
gpl | gnu | gnu general public license
gpl-2 | gpl | gnu gpl (version |v )?2( 0)?
gpl-3 | gpl | gnu gpl (version |v )?3( 0)?
gpl | gpl | gnu gpl
lgpl-2 | gnu | gnu library general public license (version |v )?2( 0)?
lgpl-2.1 | gnu | gnu lesser general public license (version |v )?2 1
lgpl-3 | gnu | gnu lesser general public license (version |v )?3( 0)?
lgpl | gnu | gnu (lesser|library) general public license
agpl-3 | gnu | gnu affero general public license( (version |v )?3( 0)?)?
agpl-1 | affero | affero general public license (version |v )?1( 0)?
gfdl-1.1 | gnu | gnu free documentation license (version |v )?1 1
gfdl-1.2 | gnu | gnu free documentation license (version |v )?1 2
gfdl-1.3 | gnu | gnu free documentation license (version |v )?1 3
gfdl | gnu | gnu free documentation license
mpl-1 | mozilla | mozilla public license (version |v )?1( 0)?
mpl-1.1 | mozilla | mozilla public license (version |v )?1 1
mpl-2 | mozilla | mozilla public license (version |v )?2( 0)?
mpl | mozilla | mozilla public license
epl-1 | eclipse | eclipse public license (version |v )?1( 0)?
epl-2 | eclipse | eclipse public license (version |v )?2( 0)?
epl | eclipse | eclipse public license
edl-1 | eclipse | eclipse distribution license( (version |v )?1( 0)?)?
eupl-1.1 | european | european union public licen[cs]e (version |v )?1 1
eupl-1.2 | european | european union public licen[cs]e (version |v )?1 2
eupl | european | european union public licen[cs]e
cddl-1 | license | common development and distribution license (version |v )?1( 0)?
cddl-1.1 | license | common development and distribution license (version |v )?1 1
cddl | license | common development and distribution license
cpl-1 | license | common public license( (version |v )?1( 0)?)?
cpal-1 | license | common public attribution license( (version |v )?1( 0)?)?
ipl-1 | ibm | ibm public license( (version |v )?1( 0)?)?
bsl-1 | license | boost software license( (version |v )?1( 0)?)?
busl-1.1 | license | business source license( (version |v )?1 1)?
sspl-1 | license | server side public license( (version |v )?1)?
elastic-2 | license | elastic license( (version |v )?2( 0)?)?
isc | license | isc license
zlib | license | zlib( libpng)? license
libpng | license | libpng license
unlicense | unlicense | the unlicense
wtfpl | license | do what the (fuck|f) you want to public license
artistic-1 | artistic | artistic license (version |v )?1( 0)?
artistic-2 | artistic | artistic license (version |v )?2( 0)?
artistic | artistic | artistic license
afl-3 | license | academic free license( (version |v )?3( 0)?)?
osl-3 | license | open software license( (version |v )?3( 0)?)?
ncsa | license | university of illinois( ncsa)? open source license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
ofl-1.1 | font | sil open font license( (version |v )?1 1)?
odbl | license | open (data commons open )?database license
odc-by | license | open data commons attribution license
pddl | license | public domain dedication and license
python-2 | python | python software foundation license( (version |v )?2( 0)?)?
postgresql | license | postgresql license
php-3 | license | php license( (version |v )?3( 0)?1?)?
openssl | license | openssl license
ruby | license | ruby license
vim | license | vim license
tcl | license | tcl( tk)? license
x11 | license | x11 license
curl | license | curl license
unicode | license | unicode( dfs 2016| v3)? license
w3c | license | w3c (software|document)( notice and)? license
intel | license | intel (open source|simplified software) license
nokia | license | nokia open source license
sun | license | sun (public|industry standards source) license
apple | license | apple public source license
qpl-1 | license | q public license( (version |v )?1( 0)?)?
lppl-1.3 | latex | latex project public license( (version |v )?1 3c?)?
cecill-2.1 | cecill | cecill( free software)? license( agreement)?( (version |v )?2 1)?
mulan-2 | mulan | mulan (permissive|psl)( software license)?( (version |v )?2)?
ecl-2 | license | educational community license( (version |v )?2( 0)?)?
fair | license | fair license
json | license | json license
naumen | license | naumen public license
reciprocal | license | reciprocal public license( (version |v )?1 5)?
sleepycat | license | sleepycat license
watcom | license | sybase open watcom public license
zope | license | zope public license( (version |v )?2( 1| 0)?)?
open-rail-m | license | (creativeml |bigscience )?open rail( |)m license
llama | license | llama [234]( [123])? community license( agreement)?
gemma | gemma | gemma terms of use
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc | creative commons | creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by-sa | creative commons | creative commons attribution share ?alike( [1-4] [05])?
cc-by | creative commons | creative commons attribution( [1-4] [05])?
cc0 | creative commons | creative commons zero( 1 0)?( universal)?
cc | creative commons | creative commons( public)? licen[cs]e
"""

# Identifiers, addresses and short mentions.
MENTIONS = """
mit | spdx | spdx license identifier mit
apache-2 | spdx | spdx license identifier apache 2 0
bsd-2 | spdx | spdx license identifier bsd 2 clause
bsd-3 | spdx | spdx license identifier bsd 3 clause
gpl-2 | spdx | spdx license identifier gpl 2 0( only| or later)?
gpl-3 | spdx | spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1( only| or later)?
lgpl-3 | spdx | spdx license identifier lgpl 3 0( only| or later)?
agpl-3 | spdx | spdx license identifier agpl 3 0( only| or later)?
mpl-2 | spdx | spdx license identifier mpl 2 0
epl-2 | spdx | spdx license identifier epl 2 0
isc | spdx | spdx license identifier isc
unlicense | spdx | spdx license identifier unlicense
cc0 | spdx | spdx license identifier cc0 1 0
mit | opensource | opensource org licen[cs]es? mit( license)?
bsd-3 | opensource | opensource org licen[cs]es? bsd 3 clause
bsd-2 | opensource | opensource org licen[cs]es? bsd 2 clause
apache-2 | apache org | apache org licenses license 2 0
gpl | gnu org | gnu org licenses gpl( [23] 0)?
lgpl | gnu org | gnu org licenses lgpl( [23] [01])?
agpl-3 | gnu org | gnu org licenses agpl( 3 0)?
mpl-2 | mozilla org | mozilla org mpl 2 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa( [1-4] [05])?
cc-by | creativecommons | creativecommons org licenses by( [1-4] [05])?
cc0 | creativecommons | creativecommons org publicdomain zero( 1 0)?
public-domain | creativecommons | creativecommons org publicdomain mark( 1 0)?
cc-by-nc-nd | cc by | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc by | cc by nc sa( [1-4] [05])?
cc-by-nc | cc by | cc by nc( [1-4] [05])?
cc-by-nd | cc by | cc by nd( [1-4] [05])?
cc-by-sa | cc by | cc by sa( [1-4] [05])?
cc-by | cc by | cc by( [1-4] [05])?
cc0 | cc0 | cc0( 1 0)?
gpl-2 | gpl | (gplv2|gpl (v|version )?2( 0)?)( or later)?
gpl-3 | gpl | (gplv3|gpl (v|version )?3( 0)?)( or later)?
lgpl-2.1 | gpl | (lgplv2 1|lgpl (v|version )?2 1)
lgpl-3 | gpl | (lgplv3|lgpl (v|version )?3( 0)?)
agpl-3 | gpl | (agplv3|agpl (v|version )?3( 0)?)
gpl | license | gpl license
lgpl | license | lgpl license
agpl-3 | license | agpl license
public-domain | public domain | (released|placed|dedicated|is) (in|into|to) the public domain
public-domain | public domain | public domain (work|software|text|book)
all-rights-reserved | rights reserved | all rights reserved
all-rights-reserved | rights reserved | copyright .{0,80}all rights reserved
proprietary | license | (proprietary|commercial) license
open-government | open government | open government licen[cs]e( v[123] 0)?
non-commercial | commercial | for (personal and )?non ?commercial use only
no-derivatives | license | no derivatives license
research-only | research | for research (purposes|use) only
"""

TIERS = (NOTICES, TEXTS, NAMES, MENTIONS)


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    tier: int


def rules() -> list[Rule]:
    """All signature rules in order of priority."""
    return [Rule(*(part.strip() for part in line.split("|", 2)), tier)
            for tier, lines in enumerate(TIERS) for line in lines.strip().splitlines()]
