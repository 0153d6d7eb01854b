import random

from opslens.llm.licenses import NOTICES, Templates, align, scan_licenses, winnow


def test_winnowing_keeps_one_of_each_window():
    runs = [random.Random(1).randrange(10**9) for _ in range(50)]
    kept = winnow(runs)
    assert all(any(i <= k < i + 4 for k in kept) for i in range(47))
    assert winnow([5]) == [0]


def test_alignment_skips_inserted_and_missing_words():
    assert align((1, 2, 3, 4, 5), (9, 1, 2, 0, 3, 5, 9), 1) == (1, 2, 4, 5)
    assert align((1, 2, 3), (1, 2, 3), 0) == (0, 1, 2)


def test_all_notices_are_found_where_they_stand(spark):
    # Made-up prose around the notices; every seventh word of long notices is replaced.
    rows, want = [], set()
    for i, (name, notice) in enumerate(NOTICES.items()):
        words = notice.split()
        if len(words) > 20:
            words = [w if j % 7 else "xyz" for j, w in enumerate(words, 1)]
        before = "İ Some prose about nothing.\n" * (i + 1)
        rows.append((i, before + " ".join(words).upper() + "\nmore prose"))
        want.add((i, name, len(before)))
    got = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license, r.start) for r in got} == want
    for r in got:
        text = rows[r.doc_id][1]
        assert r.coverage >= 0.8 and r.spans[0].start == r.start and r.spans[-1].end == r.end
        assert text[r.end:].strip(". \n)").startswith(("more prose", "XYZ"[:0] or "more"))


def test_prose_with_common_words_has_none():
    templates = Templates(NOTICES)
    for text in ("the license of this work is the one that all use", "all rights are reserved", "licensed under the", "", "a"):
        assert templates.scan(text, 0.8) == []


def test_two_notices_in_one_text():
    found = Templates(NOTICES).scan("All rights reserved. x Released under the MIT License. All rights reserved.", 0.8)
    assert [m[0] for m in found] == ["all-rights-reserved", "mit-short", "all-rights-reserved"]


def test_nulls_repeated_rows_and_long_texts(spark):
    line = "All rights reserved."
    rows = [(None, None, "x"), (None, line, "x"), (1, line, "x"), (1, line, "x"), (2, "", "x"), (3, "word " * 100_000 + line, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = sorted((str(r.doc_id), r.start, r.end) for r in scan_licenses(df).collect())
    assert got == [("1", 0, 19), ("1", 0, 19), ("3", 500_000, 500_019), ("None", 0, 19)]
    assert scan_licenses(df.limit(0)).collect() == []


def _names(text):
    return [m[0] for m in Templates(NOTICES).scan(text, 0.8)]


def test_versions_and_related_licenses_are_told_apart():
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.\n\n"
              "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
              "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {} Public License for more details.")
    for kind, version, name in (("General", "2", "gpl-2.0"), ("General", "3", "gpl-3.0"), ("Lesser General", "2.1", "lgpl-2.1"),
                                ("Lesser General", "3", "lgpl-3.0"), ("Affero General", "3", "agpl-3.0"), ("General", "x", "gpl")):
        assert _names(header.format(kind, version, kind)) == [name]
        assert _names(header.format(kind, version, kind).split("\n")[0]) == [f"{name}-grant"]
    only = header.split("Foundation")[0].format("General").replace("License as", "License version 2 as") + "Foundation."
    assert _names(only) == ["gpl-2.0-only-grant"]
    assert _names("This work is licensed under the GNU General Public License, version 2.") == ["gpl-2.0-short"]
    assert _names("Licensed under CC BY 4.0.") == ["cc-by-4.0-short"]
    assert _names("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.") == ["cc-by-sa-3.0"]


def test_short_notices_need_the_name_of_the_license():
    assert _names("Released under the BSD License.") == ["bsd-short"]
    assert _names("This project is licensed under the MIT License") == ["mit-short"]
    assert _names("Released under the Example License.") == []


def test_numbered_clauses_and_another_owner():
    text = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
            "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
            "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    assert _names(text) == ["bsd-2-clause"]
    assert _names(text + "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote "
                         "products derived from this software without specific prior written permission.") == ["bsd-3-clause"]


def test_a_notice_with_words_inserted_in_two_places():
    # Made-up notice of 50 words; the parts of 30, 40 and 30 percent stand 0, 6 and 12 words off.
    words = [f"w{i}" for i in range(50)]
    extra = ["extra"] * 6
    text = " ".join(words[:15] + extra + words[15:35] + extra + words[35:])
    [(name, share, start, end, spans)] = Templates({"made-up": " ".join(words)}).scan(text, 0.8)
    assert (name, share, start, end, len(spans)) == ("made-up", 1.0, 0, len(text), 3)
