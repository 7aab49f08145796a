"""Detection rules for licenses and rights statements.

Each rule is one line: ``label keywords pattern``. The pattern is a regular expression matched against
normalized text (lowercase words joined by single spaces, so "GPL-3.0" becomes ``gpl 3 0``) and must
start and end on word boundaries. The comma-separated keywords are a prefilter: the pattern only runs
on texts that contain at least one of them as a word. ``LICENSE`` expands to both spellings, ``V`` to
an optional "version", and ``CC`` to "Creative Commons".

Tables are listed in descending order of confidence. Within a table, earlier rules take precedence.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. Detections from a ``base`` rule are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


_ABBREVIATIONS = {
    "LICENSE": "licen[sc]e",
    "V": "(?:version |ver |v ?)?",
    "CC": "creative commons(?: licen[sc]e)?",
}

_BASE_PHRASES = r"""
cc-by     cc        cc by
gpl       general   general public license
reserved  reserved  all rights reserved
"""

_TAGS_AND_URLS = r"""
agpl          spdx  spdx license identifier agpl \d 0(?: only| or later)?
lgpl          spdx  spdx license identifier lgpl \d \d(?: only| or later)?
gpl-2.0       spdx  spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0       spdx  spdx license identifier gpl 3 0(?: only| or later)?
gfdl          spdx  spdx license identifier gfdl 1 \d
apache-2.0    spdx  spdx license identifier apache 2 0
mit-0         spdx  spdx license identifier mit 0
mit           spdx  spdx license identifier mit
bsd-2-clause  spdx  spdx license identifier bsd 2 clause
bsd-3-clause  spdx  spdx license identifier bsd 3 clause
0bsd          spdx  spdx license identifier 0bsd
isc           spdx  spdx license identifier isc
mpl-2.0       spdx  spdx license identifier mpl 2 0
epl           spdx  spdx license identifier epl [12] 0
boost         spdx  spdx license identifier bsl 1 0
busl          spdx  spdx license identifier busl 1 1
zlib          spdx  spdx license identifier zlib
unlicense     spdx  spdx license identifier unlicense
cc0           spdx  spdx license identifier cc0 1 0
cc-by-nc-nd   creativecommons  creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by         creativecommons  creativecommons org licenses by
cc0           creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0    apache           apache org licenses license 2 0
agpl          gnu              gnu org licenses agpl
lgpl          gnu              gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl-2.0       gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       gnu              gnu org licenses gpl 3 0
gpl           gnu              gnu org (?:licenses|copyleft) gpl
gfdl          gnu              gnu org (?:licenses|copyleft) fdl
mit           opensource       opensource org licenses? mit
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
isc           opensource       opensource org licenses? isc
mpl-2.0       mozilla          mozilla org (?:en us )?mpl 2 0
epl           eclipse          eclipse org legal epl
boost         boost            boost org license 1 0
ofl           sil              scripts sil org ofl
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
pddl          opendatacommons  opendatacommons org licenses pddl
unlicense     unlicense        unlicense org
lppl          lppl             latex project org lppl
"""

_LICENSE_TEXTS = r"""
mit           hereby          permission is hereby granted free of charge to any person obtaining a copy
mit           substantial     this permission notice shall be included in all copies or substantial portions
ofl           font            permission is hereby granted free of charge to any person obtaining a copy of the font
boost         organization    free of charge to any person or organization obtaining a copy of the software
ncsa          deal            to deal with the software without restriction
isc           fee             distribute this software for any purpose with or without fee is hereby granted
hpnd          fee             and its documentation for any purpose and without fee is hereby granted
bsd           redistribution  redistribution and use in source and binary forms with or without modification
bsd-3-clause  endorse         be used to endorse or promote products derived from this software
bsd-4-clause  advertising     all advertising materials mentioning features or use of this software must display
zlib          misrepresented  the origin of this software must not be misrepresented
json          evil            the software shall be used for good not evil
beerware      beer            you can buy me a beer in return
sqlite        disclaims       the author disclaims copyright to this source code
unlicense     unencumbered    this is free and unencumbered software released into the public domain
fsf-permissive royalty        are permitted in any medium without royalty provided the copyright notice
postgresql    fee             for any purpose without fee and without a written agreement is hereby granted
apache-2.0    asf             licensed to the apache software foundation asf under one or more contributor
apache-2.0    apache          apache LICENSE V2 0 (?:january 2004|the LICENSE you may not use this file)
mpl-2.0       mpl             if a copy of the mpl was not distributed with this file
mpl-1.1       mozilla         contents of this file are subject to the mozilla public LICENSE V1 1
epl           eclipse         accompanying materials are made available under the terms of the eclipse public LICENSE
cddl          distribution    are subject to the terms of the common development and distribution LICENSE
gpl-2.0       foundation      gnu general public LICENSE as published by the free software foundation (?:either )?V2
gpl-3.0       foundation      gnu general public LICENSE as published by the free software foundation (?:either )?V3
gpl-3.0       copyleft        is a free copyleft LICENSE for software and other kinds of works
agpl          cooperation     ensure cooperation with the community in the case of network server software
gfdl          invariant       with no invariant sections (?:with )?no front cover texts
artistic      perl            under the same terms as (?:the )?perl (?:5 )?(?:programming language system )?itself
cc0           waived          has waived all copyright and related or neighbou?ring rights
ms-pl         governs         this LICENSE governs use of the accompanying software if you use the software you accept
ogl           sector          contains public sector information licensed under the open government LICENSE
cc-by         unrestricted    permits unrestricted use distribution and reproduction in any medium provided the original
"""

_LICENSE_NAMES = r"""
cc-by-nc-nd   attribution     (?:CC )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa   attribution     (?:CC )?attribution non ?commercial share ?alike
cc-by-nc      attribution     (?:CC )?attribution non ?commercial
cc-by-nd      attribution     (?:CC )?attribution no ?deriv(?:s|atives|ative works)
cc-by-sa      attribution     (?:CC )?attribution share ?alike
cc-by         attribution     CC attribution|attribution \d \d (?:international|unported|generic)
cc-by-nc-nd   cc              cc by nc nd(?: \d \d)?
cc-by-nc-sa   cc              cc by nc sa(?: \d \d)?
cc-by-nc      cc              cc by nc(?: \d \d)?
cc-by-nd      cc              cc by nd(?: \d \d)?
cc-by-sa      cc              cc by sa(?: \d \d)?
cc-by         cc              cc by \d \d
cc0           cc0,zero        cc0 (?:1 0|LICENSE)(?: universal)?(?: public domain dedication)?|CC (?:zero|cc0)
cc-by-nc-nd   namensnennung   (?:CC )?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa   namensnennung   (?:CC )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung   (?:CC )?namensnennung nicht ?kommerziell
cc-by-nd      namensnennung   (?:CC )?namensnennung keine ?bearbeitung(?:en)?
cc-by-sa      namensnennung   (?:CC )?namensnennung weitergabe unter gleichen bedingungen
cc-by         namensnennung   CC namensnennung
cc-by-nc-nd   commerciale     (?:CC )?attribution pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa   commerciale     (?:CC )?attribution pas d(?: |’)utilisation commerciale partage dans les mêmes conditions
cc-by-nc      commerciale     (?:CC )?attribution pas d(?: |’)utilisation commerciale
cc-by-nd      modification    (?:CC )?attribution pas de modification
cc-by-sa      partage         (?:CC )?attribution partage dans les mêmes conditions
cc-by-nc-nd   atribución      (?:CC )?atribución no ?comercial sin ?(?:derivadas|obra ?derivada)
cc-by-nc-sa   atribución      (?:CC )?atribución no ?comercial compartir ?igual
cc-by-nc      atribución      (?:CC )?atribución no ?comercial
cc-by-nd      atribución      (?:CC )?atribución sin ?(?:derivadas|obra ?derivada)
cc-by-sa      atribución      (?:CC )?atribución compartir ?igual
cc-by         commons         CC (?:atribución|reconocimiento|attribuzione|atribuição|naamsvermelding)
agpl          affero          (?:gnu )?affero (?:general public LICENSE|gpl)(?: V[13](?: 0)?)?
lgpl          lesser,library  (?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)(?: V[23](?: [01])?)?
gpl-1.0       general         (?:gnu )?general public LICENSE V1(?: 0)?
gpl-2.0       general         (?:gnu )?general public LICENSE (?:gpl )?V2(?: 0)?
gpl-3.0       general         (?:gnu )?general public LICENSE (?:gpl )?V3(?: 0)?
gpl-2.0       general         version 2 of the gnu general public LICENSE
gpl-3.0       general         version 3 of the gnu general public LICENSE
gpl           gnu             gnu (?:general )?public LICENSE
gpl           générale        licence publique générale gnu
gpl           pública         licencia pública general (?:de )?gnu
gfdl          gnu             gnu free documentation LICENSE
gfdl          gnu             gnu lizenz für freie dokumentation
apache-2.0    apache          apache (?:software )?LICENSE V2(?: 0)?|apache V2(?: 0)? LICENSE
apache-1.1    apache          apache (?:software )?LICENSE V1 1
apache        apache          apache (?:software )?LICENSE
mit-0         attribution     mit no attribution(?: LICENSE)?
mit           license,licence (?:mit|expat|x11) (?:style )?LICENSE
mit           licensed        mit licensed|licensed under (?:the )?mit
bsd-2-clause  bsd,freebsd     (?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)(?: LICENSE)?|freebsd LICENSE
bsd-3-clause  bsd             (?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: LICENSE)?
bsd-3-clause  bsd             (?:new|modified|revised) bsd LICENSE
bsd-4-clause  bsd             (?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: LICENSE)?|original bsd LICENSE
0bsd          bsd             (?:zero clause bsd|bsd zero clause)(?: LICENSE)?
bsd           bsd             bsd (?:style |like )?LICENSEd?
isc           isc             isc LICENSE
mpl-2.0       mozilla         mozilla public LICENSE V2 0
mpl-1.1       mozilla         mozilla public LICENSE V1 1
mpl           mozilla         mozilla public LICENSE
npl           netscape        netscape public LICENSE
epl           eclipse         eclipse public LICENSE
bsd-3-clause  eclipse         eclipse distribution LICENSE
cpl           common          common public LICENSE
cpal          common          common public attribution LICENSE
cddl          common          common development and distribution LICENSE
ipl           ibm             ibm public LICENSE
eupl          european        european union public LICENSE
cecill        cecill          cecill (?:[bc] )?(?:free software )?LICENSE|licence cecill
artistic      artistic        (?:perl|clarified|under the(?: terms of the)?) artistic LICENSE|artistic LICENSE V[12] 0
boost         boost           boost software LICENSE
zlib          zlib            zlib (?:libpng )?LICENSE
python        python          python software foundation LICENSE
php           php             php LICENSE
ruby          ruby            ruby (?:s )?LICENSE
postgresql    postgresql      postgresql LICENSE
openssl       openssl         openssl LICENSE
openldap      openldap        openldap public LICENSE
ncsa          ncsa            (?:university of illinois )?ncsa open source LICENSE
afl           academic        academic free LICENSE
osl           software        open software LICENSE
ecl           educational     educational community LICENSE
upl           permissive      universal permissive LICENSE
apsl          apple           apple public source LICENSE
ms-pl         microsoft       microsoft public LICENSE
ms-rl         microsoft       microsoft reciprocal LICENSE
rpl           reciprocal      reciprocal public LICENSE
qpl           public          q public LICENSE
spl           sun             sun public LICENSE
zpl           zope            zope public LICENSE
lppl          latex           latex project public LICENSE
nasa          nasa            nasa open source agreement
sleepycat     sleepycat       sleepycat LICENSE
vim           vim             vim LICENSE
w3c           w3c             w3c (?:software (?:and document )?(?:notice and )?|document )LICENSE
unicode       unicode         unicode (?:inc )?LICENSE(?: agreement)?
blueoak       oak             blue oak model LICENSE
mulan         mulan           mulan (?:permissive software LICENSE|psl)
ofl           font            (?:sil )?open font LICENSE
ubuntu-font   ubuntu          ubuntu font LICENSE
freetype      freetype        freetype (?:project )?LICENSE
cern-ohl      cern            cern (?:open hardware LICENSE|ohl)
odbl          database        (?:open data commons )?open database LICENSE
odc-by        commons         open data commons attribution LICENSE
pddl          dedication      public domain dedication and LICENSE
cdla          community       community data LICENSE agreement
ogl           government      open government LICENSE
etalab        ouverte         licence ouverte(?: etalab)?
dl-de         datenlizenz     datenlizenz deutschland
free-art      art             free art LICENSE|licence art libre
opl           publication     open publication LICENSE
ogl-games     game            open game LICENSE
unlicense     unlicense       the unlicense
beerware      beerware,ware   beer ?ware LICENSE
busl          business        business source LICENSE
sspl          server          server side public LICENSE
elastic       elastic         elastic LICENSE
fsl           functional      functional source LICENSE
commons-clause clause         commons clause LICENSE condition
polyform      polyform        polyform (?:noncommercial|shield|strict|perimeter|small business|free trial) LICENSE
hippocratic   hippocratic     hippocratic LICENSE
openrail      rail,openrail   (?:creativeml|bigscience|bigcode) open ?rail|open ?rail (?:m )?LICENSE
eula          agreement       end user LICENSE agreement
"""

_RIGHTS_STATEMENTS = r"""
reserved      vorbehalten     alle rechte vorbehalten
reserved      réservés        tous droits réservés
reserved      reservados      todos los derechos reservados|reservados todos los derechos
reserved      reservados      todos os direitos reservados
reserved      riservati       tutti i diritti (?:sono )?riservati
reserved      voorbehouden    alle rechten voorbehouden
reserved      zastrzeżone     wszelkie prawa zastrzeżone
reserved      förbehållna     alla rättigheter förbehållna
reserved      защищены        (?:в|В)се права защищены
reserved      reproduced      no part of this (?:publication|book|work|document|website|site) may be reproduced
reserved      rewritten       may not be published broadcast rewritten or redistributed
reserved      prohibited      unauthori[sz]ed (?:copying|reproduction|duplication) (?:\S+ ){0,8}prohibited
reserved      reproduced      may not be (?:copied or )?reproduced (?:\S+ ){0,8}without (?:\S+ ){0,3}permission
proprietary   confidential    proprietary and confidential|confidential and proprietary
non-commercial only           for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
non-commercial commercial     not for commercial use|commercial use is (?:prohibited|not permitted)
no-ai-training train,training may not be used (?:to train|for training) (?:\S+ ){0,2}(?:ai|artificial|machine|language)
no-ai-training mining         including those for text and data mining
public-domain domain          (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain domain          this (?:work|file|image|text|code|software|book) is in the public domain
public-domain domain          public domain (?:mark|dedication)
public-domain restrictions    no known copyright restrictions
public-domain reserved        no rights reserved
public-domain gemeinfrei      (?:werk|text|datei) ist gemeinfrei
public-domain domaine         est dans le domaine public
public-domain dominio         (?:es de|está en el) dominio público
us-government government      is a work of the (?:u s|us|united states) (?:federal )?government
gutenberg     gutenberg       project gutenberg (?:tm )?LICENSE
"""

_SHORT_NAMES = r"""
agpl        agpl,agplv3         agpl(?: V3(?: 0)?)?|agplv3
lgpl        lgpl,lgplv2,lgplv3  lgpl(?: V[23](?: [01])?)?|lgplv[23]
gpl-2.0     gpl,gplv2,gpl2      (?:gnu |under (?:the )?)?(?:gpl V2(?: 0)?|gplv?2)
gpl-3.0     gpl,gplv3,gpl3      (?:gnu |under (?:the )?)?(?:gpl V3(?: 0)?|gplv?3)
gpl         gpl                 (?:gnu|under(?: the)?) gpl|gpl LICENSEd?
gfdl        gfdl                gfdl
apache-2.0  apache              (?:under (?:the )?|LICENSE )apache 2 0
mpl-2.0     mpl                 mpl V2 0
epl         epl                 epl V[12] 0
eupl        eupl                eupl V1 [012]
cddl        cddl                cddl V1 [01]
odbl        odbl                odbl
ofl         ofl                 sil ofl|ofl V1 1
cc0         cc0                 cc0
wtfpl       wtfpl               wtfpl
sspl        sspl                sspl V1
creative-commons commons        creative commons LICENSE
"""


def _parse_rules(
    table: str, confidence: float, base: bool = False
) -> list[LicenseRule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for abbreviation, expansion in _ABBREVIATIONS.items():
            pattern = pattern.replace(abbreviation, expansion)
        rules.append(
            LicenseRule(label, tuple(keywords.split(",")), pattern, confidence, base)
        )
    return rules


RULES = (
    *_parse_rules(_TAGS_AND_URLS, 1.0),
    *_parse_rules(_LICENSE_TEXTS, 0.95),
    *_parse_rules(_LICENSE_NAMES, 0.9),
    *_parse_rules(_RIGHTS_STATEMENTS, 0.8),
    *_parse_rules(_BASE_PHRASES, 0.7, base=True),
    # Repeat the base phrases as regular rules so they also match across typographic punctuation.
    *_parse_rules(_BASE_PHRASES, 0.7),
    *_parse_rules(_SHORT_NAMES, 0.6),
)
