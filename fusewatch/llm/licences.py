"""Recognize licences by their sentences.

A text is normalized and searched for known licence sentences, each as a whole. They map to
identifiers, and the sequence of identifiers is matched against ordered rules: the most specific
rule comes first and takes its sentences with it, so that a full licence text is not reported again
by its parts. Only built-in functions run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm.common import let
from fusewatch.sources.tables import read_table

#: Identifier -> sentences, as licences print them. ``{}`` stands for any name.
SENTENCES = {
    "GplGrant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "Gpl2Grant": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"],
    "GplNoWarranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"],
    "Gpl3Name": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "Licensed under the GPLv3", "GNU General Public License Version 3, 29 June 2007", "SPDX-License-Identifier: GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "Gpl2Name": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GPLv2", "GNU General Public License Version 2, June 1991", "SPDX-License-Identifier: GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later"],
    "Lgpl3Grant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "Lgpl21Grant": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"],
    "Lgpl3Name": ["Licensed under the GNU Lesser General Public License, version 3", "Licensed under the LGPLv3", "GNU Lesser General Public License Version 3, 29 June 2007", "SPDX-License-Identifier: LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "Lgpl21Name": ["Licensed under the GNU Lesser General Public License, version 2.1", "Licensed under the LGPLv2.1", "GNU Lesser General Public License Version 2.1, February 1999", "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AgplGrant": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "AgplName": ["Licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPLv3", "GNU Affero General Public License Version 3, 19 November 2007", "SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "MplName": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "IscGrant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "IscName": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "CcZeroName": ["To the extent possible under law, {} has waived all copyright and related or neighboring rights to this work", "Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"],
    "UnlicenseName": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense"],
    "ApacheName": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")', "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0"],
    "ApacheTerms": ["you may not use this file except in compliance with the License"],
    "ApacheBasis": ['Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'],
    "MitName": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", "SPDX-License-Identifier: MIT"],
    "MitGrant": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'],
    "MitNotice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "BsdGrant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "BsdSource": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "BsdBinary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "BsdNames": ["Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "Bsd3Name": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "Bsd2Name": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "CcByNcName": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CcByName": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CcBySaName": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "AllRights": ["All rights reserved"],
}
#: Licence -> identifiers that must follow each other, most specific first. Sentences that no
#: licence knows may stand between them.
RULES = [
    ("BSD-3-Clause", "BsdGrant BsdSource BsdBinary BsdNames"), ("BSD-2-Clause", "BsdGrant BsdSource BsdBinary"),
    ("BSD-3-Clause", "Bsd3Name"), ("BSD-2-Clause", "Bsd2Name"),
    ("MIT", "MitName MitGrant MitNotice"), ("MIT", "MitGrant MitNotice"), ("MIT", "MitName"),
    ("Apache-2.0", "ApacheName ApacheTerms ApacheBasis"), ("Apache-2.0", "ApacheName"),
    ("GPL-3.0", "GplGrant GplNoWarranty"), ("GPL-3.0", "GplGrant"), ("GPL-3.0", "Gpl3Name"),
    ("GPL-2.0", "Gpl2Grant GplNoWarranty"), ("GPL-2.0", "Gpl2Grant"), ("GPL-2.0", "Gpl2Name"),
    ("LGPL-3.0", "Lgpl3Grant"), ("LGPL-3.0", "Lgpl3Name"), ("LGPL-2.1", "Lgpl21Grant"), ("LGPL-2.1", "Lgpl21Name"),
    ("AGPL-3.0", "AgplGrant"), ("AGPL-3.0", "AgplName"), ("MPL-2.0", "MplName"), ("ISC", "IscGrant"), ("ISC", "IscName"),
    ("CC0-1.0", "CcZeroName"), ("Unlicense", "UnlicenseName"),
    ("CC-BY-NC-4.0", "CcByNcName"), ("CC-BY-SA-4.0", "CcBySaName"), ("CC-BY-4.0", "CcByName"),
    ("all-rights-reserved", "AllRights"),
]


#: Between the words of a sentence, and where a known sentence has a colon or semicolon itself.
GAP, MARK = r"[ \n]{1,2}", r"[ \n|:;]{1,3}"
#: A name within a sentence, which may hold an abbreviation with its full stop.
NAME = r"[ \n][^\x00]{1,120}?[ \n|]{1,3}"
#: A tag may join licences: ``MIT OR Apache-2.0``. Each but the first follows one of these words.
TAG = "spdx license identifier"
JOINT = rf" (?:or|and|with) (?!later)(?<={TAG}[ |:\n]{{1,3}}[a-z0-9. ]{{1,200}})"
#: What starts a line of a comment: marks, or a word in Fortran, M4 and batch files.
COMMENT = r"(?m)^[ .;:!?]*+(?:(?:c|dnl|rem) )?+"


def marked(text: Column) -> Column:
    """Lower-case words with a space or a line feed between them, and ``|`` for blank lines and for
    ``. ; : ! ?`` before white space. Comment marks at the start of lines are left out."""
    lines = F.regexp_replace(F.lower(text), r"\R", "\n")
    plain = F.regexp_replace(lines, r"[^\p{L}\p{N}\n.;:!?]+", " ")
    return F.regexp_replace(F.regexp_replace(plain, COMMENT, ""), r"(?<![.;:!?])[.;:!?]++(?:[ \n]++|$)|\n\n++", "|")


def _words(sentence: str) -> list[str]:
    return [w for part in re.split("[:;.] ", sentence) for w in re.findall(r"[a-z0-9.]+", part.lower())]


def _pattern(sentence: str) -> str:
    return NAME.join(MARK.join(GAP.join(map(re.escape, _words(part))) for part in re.split("[:;.] ", piece.strip()))
                     for piece in sentence.split("{}"))


def _identifier(found: Column) -> Column:
    """The identifier of a sentence that was found: by its words, or by its pattern if it holds a name."""
    known = {" ".join(_words(s)): k for k, listed in SENTENCES.items() for s in listed if "{}" not in s}
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    named = [F.when(found.rlike(f"^{_pattern(s)}"), F.lit(k)) for k, listed in SENTENCES.items() for s in listed if "{}" in s]
    return F.coalesce(F.try_element_at(table, F.regexp_replace(found, "[^a-z0-9.]+", " ")), *named)


def _tags_apart(text: Column) -> Column:
    """Give every licence of a joint tag a tag of its own."""
    return F.when(F.contains(text, F.lit(TAG)), F.regexp_replace(text, JOINT, f"|{TAG}|")).otherwise(text)


def _spaced(ids: str) -> str:
    """Each identifier between spaces of its own, so that repeats of a sequence are all replaced."""
    return "".join(f" {k} " for k in ids.split())


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` (array, in text order) and ``licences`` (array, without repeats).

    Both are empty for texts without a known sentence and for NULL. A sentence may be wrapped over
    several lines, also inside a comment, and may start or end with any line.
    """
    patterns = sorted((_pattern(s) for listed in SENTENCES.values() for s in listed), key=len, reverse=True)
    whole = r"(?<![^|\n])(?:" + "|".join(patterns) + r")(?= ?(?:[|\n]|$))"
    found = F.regexp_extract_all(let(marked(F.col(text)), _tags_apart), F.lit(whole), F.lit(0))
    ids = F.transform(found, _identifier)
    out = docs.withColumn("sentence_ids", F.coalesce(ids, F.array().cast("array<string>")))
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(_spaced(seq)).alias("seq")) for name, seq in RULES))
    left = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    matched = F.aggregate(
        rules, F.struct(left.alias("left"), F.array().cast("array<string>").alias("found")),
        lambda a, r: F.when(F.contains(a["left"], r["seq"]), F.struct(
            F.replace(a["left"], r["seq"], F.lit("")).alias("left"),
            F.array_append(a["found"], r["name"]).alias("found"))).otherwise(a),
        lambda a: F.array_distinct(a["found"]))
    return out.withColumn("licences", F.when(F.size("sentence_ids") > 0, matched).otherwise(F.array().cast("array<string>")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence sentences of every document."""
    return scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
