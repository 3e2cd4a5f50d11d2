from wardline.llm.licenses import TEMPLATES, Matcher, scan_licenses

SCHEMA = "path string, text string, license string"


def test_notices_and_inheritance(spark):
    """Made-up files; the words beside the notices are nonsense."""
    filler = "quiet river stones move along under the old mill and of this " * 20
    rows = [(f"own/{i}.txt", f"{filler}\n# {text}.\n{filler}", "x") for i, (_, text) in enumerate(TEMPLATES)]
    rows += [("LICENSE", TEMPLATES[0][1], "x"), ("a/b/COPYING.txt", "Released under the MIT License", "x"), ("a/LICENSE", filler, "x"),
             ("a/b/c/d/file.py", filler, "x"), ("a/b/file.py", None, "x"), ("a/file.py", "", None), ("ab/file.py", "the license", None),
             ("top.py", filler, None), ("top.py", filler, None), (None, "Released under the MIT License", None), (None, None, None)]
    got = sorted((tuple(r)[:2] + (r.inherited_from,) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    expected = [(f"own/{i}.txt", name, None) for i, (name, _) in enumerate(TEMPLATES)]
    expected += [("LICENSE", "Apache-2.0", None), ("a/b/COPYING.txt", "MIT", None), ("a/LICENSE", "Apache-2.0", ""),
                 ("a/b/c/d/file.py", "MIT", "a/b"), ("a/b/file.py", "MIT", "a/b"), ("a/file.py", "Apache-2.0", ""),
                 ("ab/file.py", "Apache-2.0", ""), ("top.py", "Apache-2.0", ""), ("top.py", "Apache-2.0", ""), (None, "MIT", None), (None, None, None)]
    assert got == sorted(expected, key=str)


def test_headers_over_several_lines():
    """Customary headers between made-up code."""
    matcher = Matcher(TEMPLATES, {"": 1000, "the": 900, "of": 800, "and": 800, "to": 700}, 0.75)
    texts = dict(TEMPLATES)
    wrap = lambda text, n=9: "\n".join("# " + " ".join(text.split()[i:i + n]) for i in range(0, len(text.split()), n))
    code = "\n\nimport river\nstone = river.mill(12)\n"
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    gpl = next(t for n, t in TEMPLATES if n == "GPL-3.0" and t.startswith("This program"))
    assert matcher.notice(bsd + code)[2] == "BSD-3-Clause"
    assert matcher.notice("# Copyright 2020 A. Miller\n#\n" + wrap(gpl) + code)[2] == "GPL-3.0"
    for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "LGPL-2.1", "GPL-2.0"):
        assert matcher.notice(wrap(texts[name]) + code)[2] == name


def test_affero_text_is_told_from_its_model():
    matcher = Matcher(TEMPLATES, {"": 1000, "the": 900, "of": 800, "and": 800, "to": 700}, 0.75)
    text = next(t for n, t in TEMPLATES if n == "GPL-3.0" and len(t) > 9999)
    assert matcher.notice(text)[2] == "GPL-3.0"
    affero = text.replace("GNU General Public", "GNU Affero General Public").replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC")
    assert matcher.notice(affero)[2] == "AGPL-3.0"


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
