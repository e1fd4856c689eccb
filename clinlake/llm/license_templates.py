"""Built-in license templates by SPDX identifier: full texts, standard file headers and one-sentence notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from clinlake.sources.literals import create_literal_df

# Common phrasings of one-sentence license notices.
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "Text is available under {}.",
)
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": (
        "the Mozilla Public License, Version 2.0",
        "the Mozilla Public License 2.0",
    ),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    contents = (resources.files(__package__) / "license_texts.txt").read_text("utf-8")
    _, *sections = re.split(r"^\[(.+)\]\n", contents, flags=re.MULTILINE)
    yield from zip(sections[::2], sections[1::2])
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            yield f"{short_name}-{version}", _GNU_HEADER.format(
                name=name, version=version
            )


def _iter_license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _LICENSE_NAMES.items()
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            abbreviations = (
                f"the {short_name} v{version}",
                f"the {short_name}v{version}",
            )
            yield f"{short_name}-{version}", (
                f"the {name}, version {version}",
                *abbreviations,
            )
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            full_name = f"a Creative Commons {terms} {version} {jurisdiction} License"
            yield f"CC-{variant}-{version}", (f"CC {variant} {version}", full_name)


def template_texts() -> list[tuple[str, str]]:
    """Return all built-in (license, text) pairs, including each text's first paragraph to match within longer files."""
    templates = set()
    for license_id, text in _iter_license_texts():
        templates |= {
            (license_id, text.strip()),
            (license_id, text.partition("\n\n")[0].strip()),
        }
    for license_id, names in _iter_license_names():
        templates.add((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates |= {
            (license_id, notice.format(name))
            for name in names
            for notice in _NOTICE_TEMPLATES
        }
    return sorted(templates)


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame of `license` and `text`, to use directly or extend."""
    rows = [
        {"license": license_id, "text": text} for license_id, text in template_texts()
    ]
    return create_literal_df(spark, rows, "license string, text string")
