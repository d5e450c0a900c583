"""Tests for license detection. All files and copyright holders are fictional."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from larder.llm.license_templates import TEMPLATES
from larder.llm.licenses import match_templates, scan_licenses, build_template_table
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FILE_SCHEMA = "doc_id bigint, path string, text string"
LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def format_license_header(notice):
    comment = textwrap.fill(
        notice,
        76,
        initial_indent=" * ",
        subsequent_indent=" * ",
        break_on_hyphens=False,
    )
    return f"/*\n * Copyright (C) 2019 Example Pantry Ltd. All rights reserved.\n *\n{comment}\n */\nint main() {{}}"


def test_cosine_similarity_matches_dense_tf_idf(spark):
    def count_terms(text):
        words = text.split()
        return Counter(words + list(zip(words, words[1:])))

    def vectorize(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        weights = vectorize(text).items()
        cosines = [
            (
                sum(
                    weight * vectorize(template).get(term, 0)
                    for term, weight in weights
                ),
                name,
            )
            for name, template in templates
        ]
        return max(cosines)[1], pytest.approx(max(cosines)[0])

    templates = [
        ("A", "use it freely and share it"),
        ("B", "share it alike or not at all"),
        ("C", "use it never"),
    ]
    notices = ["share it share it freely", "never use it at home", "use it never"]
    notices_df = create_documents_df(
        spark, enumerate([*notices, "unrelated"]), "notice bigint, text string"
    )
    matches = sorted(
        match_templates(notices_df, build_template_table(spark, templates)).collect()
    )
    assert [(row.license, row.cosine) for row in matches] == list(
        map(find_best_match, notices)
    )


def test_detects_license_notices_anywhere_in_file(spark):
    cases = [
        (name, format_license_header(text))
        for name, text in LONGEST_TEMPLATES.items()
        if len(text) > 150
    ]
    cases += [
        ("MIT", "# SPDX-License-Identifier: MIT\nimport os"),
        (
            "GPL-2.0",
            "Distributed under the terms of the GNU General Public Licence, version 2.",
        ),
        ("GPL-3.0", "Released under the GPLv3 license"),
        (
            "CC-BY-SA-4.0",
            generate_text("long", 200_000) + "\nAvailable under CC BY-SA 4.0.",
        ),
        (
            "LicenseRef-Proprietary",
            "Copyright 2021 Example Pantry Ltd. All rights reserved.",
        ),
        (
            None,
            "She lost her fishing license last spring, and with it the rights to the lake.",
        ),
        (None, "a warranty\n" * 30_000),
        (None, ""),
        (None, None),
    ]
    files_df = create_documents_df(
        spark, [(n, f"f{n}.c", text) for n, (_, text) in enumerate(cases)], FILE_SCHEMA
    )
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "license"),
        enumerate(name for name, _ in cases),
    )


def test_files_inherit_from_nearest_licensed_folder(spark, nothing_is_light):
    cases = [
        ("a/LICENSE", LONGEST_TEMPLATES["MIT"], "MIT", "/a/"),
        *[("a/src/deep/main.c", "code", "MIT", "/a/")] * 100,
        ("/a//other.c", None, "MIT", "/a/"),
        ("a/license.py", "code", "MIT", "/a/"),
        ("a/own.c", format_license_header(LONGEST_TEMPLATES["ISC"]), "ISC", "/a/"),
        ("a/vendor/COPYING.txt", LONGEST_TEMPLATES["GPL-3.0"], "GPL-3.0", "/a/vendor/"),
        ("a/vendor/x/lib.c", "code", "GPL-3.0", "/a/vendor/"),
        ("a/odd/Licence.md", "Ask me first.", "NOASSERTION", "/a/odd/"),
        ("a/odd/x.c", "code", "NOASSERTION", "/a/odd/"),
        ("ab/x.c", "code", None, None),
        ("two/LICENSE-MIT", LONGEST_TEMPLATES["MIT"], "MIT", "/two/"),
        ("two/LICENSE-APACHE", LONGEST_TEMPLATES["Apache-2.0"], "Apache-2.0", "/two/"),
        ("two/x.c", "code", "Apache-2.0", "/two/"),
        ("top.c", "code", None, None),
        (None, "Licensed under the MIT License", "MIT", None),
    ]
    files_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, path, text) for path, text, _, _ in cases], FILE_SCHEMA
        )
    )
    result_df = scan_licenses(files_df).select("path", "license", "inherited_from")
    assert_same_rows(
        result_df, [(path, name, folder) for path, _, name, folder in cases]
    )


def test_file_license_overrides_folder_license(spark):
    spdx_tags = {
        "GPL-2.0 WITH Linux-syscall-note": "GPL-2.0",
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-2.1+": "LGPL-2.1",
        "(MIT OR Apache-2.0)": "Apache-2.0 OR MIT",
        "(MIT OR ISC) AND GPL-2.0-only": "GPL-2.0 AND ISC AND MIT",
        **{
            name: name
            for name in (
                "EPL-2.0",
                "BSD-4-Clause",
                "CC-BY-NC-ND-4.0",
                "CC-BY-NC-SA-4.0",
            )
        },
        **dict.fromkeys(
            (
                "OSL-3.0",
                "MIT AND Pantry-1.0",
                "CC-BY-NC-3.0",
                "BSD-3-Clause-No-Nuclear",
            ),
            "NOASSERTION",
        ),
    }
    cases = {
        f"/* SPDX-License-Identifier: {tag} */\nint main;": name
        for tag, name in spdx_tags.items()
    } | {
        "Licensed under the Server Side Public License, version 1": "SSPL-1.0",
        "Licensed under the Pantry Public License, version 2.0": "NOASSERTION",
        "# Released under the Do As You Please license.": "NOASSERTION",
        "# Copyright 2020 Example Pantry Ltd.": "MIT",
    }
    files = [
        (-1, "LICENSE", LONGEST_TEMPLATES["MIT"]),
        *((n, f"src/{n}.c", text) for n, text in enumerate(cases)),
    ]
    result_df = scan_licenses(create_documents_df(spark, files, FILE_SCHEMA)).select(
        "doc_id", "license"
    )
    assert dict(result_df.collect()) == {-1: "MIT"} | dict(enumerate(cases.values()))


def test_random_tree_of_rewrapped_licenses_matches_ancestor_lookup(spark):
    rng = random.Random(1)
    license_names = sorted(LONGEST_TEMPLATES)
    folders = {"/".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(150)}
    license_by_folder = {
        folder: rng.choice(license_names) for folder in rng.sample(sorted(folders), 30)
    }
    files = [(0, f"{folder}/main.c", "code") for folder in folders]
    for folder, name in license_by_folder.items():
        terms = textwrap.fill(
            LONGEST_TEMPLATES[name].replace("this software", "this project"),
            rng.randint(40, 90),
        )
        files.append(
            (
                1,
                f"{folder}/COPYING",
                f"Copyright (c) 2021 Example Pantry Ltd\n\n{terms}",
            )
        )

    def find_nearest_license(path):
        return (
            path
            and (
                license_by_folder.get(path)
                or find_nearest_license(path.rpartition("/")[0])
            )
            or None
        )

    result_df = scan_licenses(create_documents_df(spark, files, FILE_SCHEMA)).select(
        "path", "license"
    )
    assert dict(result_df.collect()) == {
        path: find_nearest_license(path) for _, path, _ in files
    }


def test_empty_table(spark):
    assert scan_licenses(create_documents_df(spark, [], FILE_SCHEMA)).collect() == []


def test_detects_full_licenses_by_title_and_third_bsd_clause_for_any_holder(spark):
    # Synthetic files: real titles followed by filler, and a narrowly wrapped BSD license with a fictional holder.
    terms = "\n".join(
        f"{n}. The license covers {generate_text(n, 12)}." for n in range(150)
    )
    bsd_text = LONGEST_TEMPLATES["BSD-3-Clause"].replace(
        "the copyright holder", "Acme Tools Inc."
    )
    clauses = re.split(r" \d\. | (?=THIS SOFTWARE IS)", bsd_text)
    texts = {
        "Apache-2.0": f"\n      Apache License\n   Version 2.0, January 2004\n\n{terms}",
        "MPL-2.0": f"Copyright 2020 Acme\n\nSee below.\n\nMozilla Public License Version 2.0\n====\n{terms}",
        "LGPL-2.0": f"  GNU LIBRARY GENERAL PUBLIC LICENSE\r\n  Version 2, June 1991\r\n{terms}",
        "BSD-3-Clause": "\n\n".join(textwrap.fill(clause, 60) for clause in clauses),
        "BSD-2-Clause": "\n\n".join(
            textwrap.fill(clause, 60) for clause in clauses if "endorse" not in clause
        ),
        "NOASSERTION": terms,
    }
    files = [(0, f"{name}/LICENSE", text) for name, text in texts.items()]
    result_df = scan_licenses(create_documents_df(spark, files, FILE_SCHEMA))
    assert_same_rows(
        result_df.select("path", "license"),
        [(f"{name}/LICENSE", name) for name in texts],
    )


def test_detects_title_after_preamble_and_ignores_cited_licenses(spark):
    # Synthetic files: real titles surrounded by filler.
    preamble = "\n".join(generate_text(n, 8) for n in range(500))
    terms = "\n".join(
        f"{n}. The license covers {generate_text(n, 12)}." for n in range(150)
    )
    citation = "GNU General Public License, version 2"
    texts = {
        "Apache-2.0": f"{preamble}\n  Apache License\n  Version 2.0, January 2004\n{terms}",
        "MPL-2.0": f"{preamble}\nMozilla Public License Version 2.0\n{terms}\n{citation}\n{terms}",
        "BSD-3-Clause": f"{format_license_header(LONGEST_TEMPLATES['BSD-3-Clause'])}\n{preamble}\n{citation}\n{terms}",
    }
    files = [(0, f"{name}/LICENSE", text) for name, text in texts.items()]
    files += [(1, f"{name}/src/main.c", "code") for name in texts]
    result_df = scan_licenses(create_documents_df(spark, files, FILE_SCHEMA))
    assert_same_rows(
        result_df.select("path", "license"),
        [(path, path.split("/")[0]) for _, path, _ in files],
    )


def test_detects_license_line_regardless_of_surrounding_text(spark):
    # Synthetic files: license lines next to unrelated code and filler that contain license keywords.
    code = "import os\nfrom auth import permissions"
    paragraph = f"{generate_text(1, 40)} reliable {generate_text(2, 40)} rights."
    copyright_line = "# Copyright 2020 Acme. All rights reserved."
    cases = [
        ("MIT", f"# SPDX-License-Identifier: MIT\n{code}"),
        ("MIT", f"{copyright_line}\n# SPDX-License-Identifier: MIT\n{code}"),
        ("MIT", f"{paragraph}\nReleased under the MIT License.\n{paragraph}"),
        ("CC-BY-NC-4.0", f"{paragraph} Licensed under CC BY-NC 4.0. {paragraph}"),
        (
            "GPL-3.0",
            f"{paragraph}\n# Licensed under the GNU General Public License,\n# version 3.\n{code}",
        ),
        ("LicenseRef-Proprietary", f"{copyright_line}\n{code}\n{paragraph}"),
        (
            None,
            f"{copyright_line}\n# Use of this source code is governed by a license that can be found in the root folder.",
        ),
        (None, f"{code}\n{paragraph}"),
    ]
    files_df = create_documents_df(
        spark, [(n, f"f{n}.py", text) for n, (_, text) in enumerate(cases)], FILE_SCHEMA
    )
    assert_same_rows(
        scan_licenses(files_df).select("doc_id", "own_license"),
        enumerate(name for name, _ in cases),
    )
