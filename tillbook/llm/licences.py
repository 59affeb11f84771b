"""Find licence texts by a digest of their canonical form.

Texts that say the same are brought to one form: lower case, no punctuation, no copyright lines, one spelling of
words that have several. Whole texts are then looked up by digest, so each costs one hash and one join row.
A document is looked up as a whole, and each of its lines as a text of its own.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Public notices and short licence texts, by SPDX identifier; the folder licence_texts holds longer ones.
KNOWN_LICENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]
# Spellings of the same word, without blanks; the first is replaced by the second.
SAME_WORDS = [
    ("licenc", "licens"), ("organisation", "organization"), ("favour", "favor"), ("judgement", "judgment"), ("acknowledgement", "acknowledgment"),
    ("version", "v"),
]
# A canonical line that only names the owner of the copyright, such as "copyright2020example", "copyrightcexample" or
# "c2020example". After the word, licences themselves go on with those listed here.
_COPYRIGHT_LINE = (
    r"^(?:(?:copyright|c|©)+(?:\d{4}|by|the)|copyright(?!able|also|and|are|claim|disclaimer|doctrine|ed|holder|if|interest|is|law|licens|like|line|notice"
    r"|of|on|or|owner|patent|permission|s|statement|th|to|treat|$))"
)
# What people write above the terms: the licence's name, and that all rights are reserved.
_HEADING = (
    r"^(?:(?:the)?(?:mit|isc|x11|zlib|(?:new|modified|revised|simplified)?bsd(?:[23]clause)?|[23]clausebsd)(?:neworrevised|simplified)?licens[es]*(?:mit|isc)?)?"
    r"(?:allrightsreserved)?(?=.)"
)


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text: only letters and digits, in lower case and one spelling.

    Blanks go too, so hyphens and line lengths make no difference. Copyright lines and empty ones are left out.
    """
    out = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", "")
    for other, word in SAME_WORDS:
        out = F.replace(out, F.lit(other), F.lit(word))
    return F.filter(F.split(out, "\n"), lambda line: (line != "") & ~line.rlike(_COPYRIGHT_LINE))


def text_digest(lines: Column) -> Column:
    """The digest of a whole text by its canonical lines; a heading before the terms makes no difference."""
    return F.md5(F.regexp_replace(F.array_join(lines, ""), _HEADING, ""))


def stored_licences() -> list[tuple[str, str]]:
    """The full texts in the folder licence_texts: as they are, without instructions after the terms, and unwrapped."""
    out = []
    for file in sorted(files("tillbook.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        terms = re.match(r"(?s).*?END OF TERMS AND CONDITIONS", text)
        for form in {text, terms[0] if terms else text}:
            unwrapped = re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", form)
            out += [(file.name.removesuffix(".txt"), form), (file.name.removesuffix(".txt"), unwrapped)]
    return out


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences and the digests of their canonical texts, one row for each pair; by default of all that are known here."""
    table = spark.createDataFrame(licences or [*KNOWN_LICENCES, *stored_licences()], "license string, text string")
    return table.select("license", text_digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The licences that each document consists of or states in a line of its own.

    Returns doc_id, license, whole_text (the document is nothing but that licence) and lines (how many of its lines
    state it), a row per document and licence found. `known` has license and digest, as `known_licences` gives
    them. Texts that are null or have no letters match nothing. Rows that repeat a doc_id add up.
    """
    lines = documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), text_digest(F.col("lines")).alias("digest"))
    each = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), F.md5(line).alias("digest")))
    found = lines.select("doc_id", F.inline(F.concat(F.array(whole), each))).join(known, "digest")
    return found.groupBy("doc_id", "license").agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines"))
