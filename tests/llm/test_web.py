"""URL verdicts, WARC round trips and licence scans."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
import textwrap

import pytest

from tunescope.llm import licenses, urls, warc

RULES = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"), urls.Rule("a.org", "/", "allow")]


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("https://M.Example.NET/en/1?q#f", ("m.example.net", "/en/1", "example.net/en/", "allow")),
        ("http://example.net/de/", ("example.net", "/de/", "net/", "block")),
        ("http://example.net", ("example.net", "", None, "allow")),
        ("http://notnet/", ("notnet", "/", None, "allow")),
        ("http://poker-bets.com/x", ("poker-bets.com", "/x", None, "block")),
        ("http://bets.com/bets", ("bets.com", "/bets", None, "allow")),
        ("http://Casino.com#/a", ("casino.com", "", None, "block")),
        ("http://casinova.com/", ("casinova.com", "/", None, "allow")),
        ("http://casino.a.org/", ("casino.a.org", "/", "a.org/", "allow")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_verdicts(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    r = urls.judge_urls(pages, RULES).first()
    assert (r.host, r.path, r.rule, r.verdict) == expected


def test_archives_return_what_was_written(spark, scratch):
    big, small = "ä" * 700, "same"
    rows = [(1, "http://a/ü b", big), (2, None, big), (3, "http://c", big), (4, "u", small), (5, "u", small), (6, "u", None), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n"), (7, "u", "again"), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"{scratch}/archives"
    index = warc.archive_pages(pages, folder, "2026-01-01T00:00:00Z")
    found = warc.read_records(index).collect()
    expected = []
    for page, _, html in rows:
        payload = (html or "").encode()
        refers = 3 if html == big and page != 3 else None
        expected.append((str(page), "revisit" if refers else "response", len(payload), hashlib.sha1(payload).hexdigest(), refers, None if refers else payload))
    assert sorted(((str(r.page_id), r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found), key=str) == sorted(expected, key=str)
    for path in {r.path for r in index.collect()}:
        lines = [line.split("\t") for line in open(f"{path}.idx").read().splitlines()]
        data = open(path, "rb").read()
        assert sum(int(n) for _, n, _ in lines) == len(data) == os.path.getsize(path)
        assert all(gzip.decompress(data[int(a) : int(a) + int(n)]).startswith(b"WARC/1.1") for a, n, _ in lines)
    assert warc.archive_pages(pages.limit(0), f"{scratch}/nothing", "2026-01-01T00:00:00Z").count() == 0


def test_one_stream_or_many_members_and_a_cut_archive():
    records = [warc._record(i, "u", b"x" * n, "d", None, "t") for i, n in enumerate((0, 10, 3_000_000))]
    whole, members = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    assert list(warc.records_in(io.BytesIO(whole))) == list(warc.records_in(io.BytesIO(members))) == records
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.records_in(io.BytesIO(gzip.compress(b"".join(records)[:-9]))))


def test_licences_are_own_or_inherited_from_the_nearest_directory(spark):
    # Made-up files.
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("readme", "nothing"),
        ("a/x.py", None),
        ("a/b/COPYING", "intro\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/y.py", "code"),
        ("a/b/z.py", "# licensed under the Apache License, Version 2.0\ncode"),
        ("ab/b.py", "a copyright of other words"),
        (None, "Released under the MIT License."),
    ]
    files = spark.createDataFrame([(*f, "own") for f in files], "path string, text string, license string")
    templates = licenses.notice_templates(spark)
    found = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(files, templates).collect()}
    assert found == {
        "LICENSE": ("MIT", "own"),
        "readme": ("MIT", "inherited"),
        "a/x.py": ("MIT", "inherited"),
        "a/b/COPYING": ("GPL-3.0", "own"),
        "a/b/c/y.py": ("GPL-3.0", "inherited"),
        "a/b/z.py": ("Apache-2.0", "own"),
        "ab/b.py": ("MIT", "inherited"),
    }
    assert licenses.scan_licenses(files.limit(0), templates).count() == 0
    assert {r.origin for r in licenses.scan_licenses(files.filter("path = 'readme'"), templates).collect()} == {"none"}


def test_full_licence_texts_are_known_without_title_and_in_other_lines(spark):
    templates = licenses.notice_templates(spark)
    texts = {r.license: r.text for r in templates.collect() if r.text.count("\n") > 5}
    assert len(texts) > 20
    # The author is made up.
    changed = {k: "Copyright (c) 2020 A. N. Author\n\n" + textwrap.fill(" ".join(v.split("\n")[1:]), 60) for k, v in texts.items()}
    files = spark.createDataFrame([(f"{k}/LICENSE", v) for k, v in changed.items()] + [(f"{k}/src/x.py", "code") for k in changed], "path string, text string")
    found = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(files, templates).collect()}
    assert found == {f"{k}/LICENSE": (k, "own") for k in changed} | {f"{k}/src/x.py": (k, "inherited") for k in changed}


GPL_HEADER = """
 This program is free software; you can redistribute it and/or modify
 it under the terms of the GNU General Public License as published by
 the Free Software Foundation; either version 2 of the License, or
 (at your option) any later version.

 This program is distributed in the hope that it will be useful,
 but WITHOUT ANY WARRANTY; without even the implied warranty of
 MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 GNU General Public License for more details.
"""
APACHE_HEADER = """
 Licensed under the Apache License, Version 2.0 (the "License");
 you may not use this file except in compliance with the License.
 You may obtain a copy of the License at

     http://www.apache.org/licenses/LICENSE-2.0
"""


@pytest.mark.parametrize("after", ["", "\n" + "int value = compute(other);\n" * 50])
def test_headers_and_tags_in_source_files(spark, after):
    # Made-up files around the headers that these licenses recommend.
    marked = lambda text, mark: "\n".join(mark + line for line in text.strip("\n").split("\n"))
    files = {
        "gpl.c": ("/* Sorts numbers.\n" + marked(GPL_HEADER, " *") + "\n */", "GPL-2.0"),
        "lgpl.c": ("/*" + GPL_HEADER.replace("General", "Lesser General").replace("version 2 ", "version 2.1 ") + "*/", "LGPL-2.1"),
        "gpl.py": ("#!/usr/bin/env python\n" + marked(GPL_HEADER.replace("version 2", "version 3"), "#"), "GPL-3.0"),
        "apache.sql": (marked(APACHE_HEADER, "--"), "Apache-2.0"),
        "tag.c": ("// SPDX-License-Identifier: MIT", "MIT"),
        "rare.c": ("/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
        "either.c": ("# SPDX-License-Identifier: (MIT OR Apache-2.0)", "(MIT OR Apache-2.0)"),
        "said.c": ("# (SPDX-License-Identifier: ISC).", "ISC"),
        "none.c": ("# SPDX-License-Identifier: NONE", None),
        "other.c": ("# Copyright of nobody. All rights of this made-up text are reserved.", None),
    }
    rows = spark.createDataFrame([(k, text + after) for k, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(rows, licenses.notice_templates(spark)).collect()} == {k: v for k, (_, v) in files.items()}


@pytest.mark.parametrize(("path", "is_licence"), [("LICENSE", True), ("a/COPYING.LESSER", True), ("LICENSE-MIT", True), ("MIT-LICENSE.txt", True), ("LICENSE-2.0.txt", True), ("src/license_check.py", False), ("licenses.json", False), ("a/copying_files.md", False)])
def test_only_licence_files_pass_their_licence_on(path, is_licence):
    assert bool(re.search(licenses._LICENCE_FILE, path)) == is_licence


@pytest.mark.parametrize(("url", "verdict"), [
    ("https://www.lucky-casino.invalid/", "block"),
    ("http://a.invalid/online-poker/slots?x=1", "block"),
    ("https://shop.invalid/free-returns/track-order", "allow"),
    ("https://farm.invalid/adult-education", "allow"),
    ("https://essex.invalid/pokerface", "allow"),
    ("https://games.invalid/poker", "allow"),
])
def test_the_vocabulary_on_hosts_made_up_for_it(spark, url, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    assert urls.judge_urls(pages, []).first().verdict == verdict
