"""Templates for license detection: standard notices, short statements and SPDX tags."""

from collections.abc import Iterator
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class Template:
    """One text variant of a license. A match must include the distinguishing words in ``key``."""

    license: str
    category: str
    text: str
    key: str = ""


# Standard notices, as published by the license stewards for inclusion in licensed works.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {family} General Public License as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version."""

UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_templates(
    spdx_id: str, category: str, *variants: tuple[str, str]
) -> Iterator[Template]:
    for text, key in [*variants, (f"SPDX-License-Identifier: {spdx_id}", spdx_id)]:
        yield Template(spdx_id, category, text, key)


def _build_software_templates() -> Iterator[Template]:
    yield from _build_templates(
        "MIT", "permissive", (MIT_GRANT, ""), ("under the MIT License", "MIT")
    )
    yield from _build_templates(
        "ISC", "permissive", (ISC_GRANT, ""), ("under the ISC License", "ISC")
    )
    grants = {2: (BSD_GRANT, ""), 3: (f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", "endorse")}
    for clauses, grant in grants.items():
        statement = (f"under the BSD {clauses}-Clause License", f"BSD {clauses}-Clause")
        yield from _build_templates(
            f"BSD-{clauses}-Clause", "permissive", grant, statement
        )
    statement = ("under the Apache License, Version 2.0", "Apache 2.0")
    yield from _build_templates(
        "Apache-2.0", "permissive", (APACHE_NOTICE, "Apache 2.0"), statement
    )
    statement = ("under the Mozilla Public License, version 2.0", "Mozilla 2.0")
    yield from _build_templates(
        "MPL-2.0", "copyleft", (MOZILLA_NOTICE, "Mozilla 2.0"), statement
    )
    yield from _build_templates(
        "Unlicense", "public_domain", (UNLICENSE_NOTICE, "unencumbered")
    )


def _build_gnu_templates() -> Iterator[Template]:
    for family, version in [
        ("", 2),
        ("", 3),
        ("Lesser", 2.1),
        ("Lesser", 3),
        ("Affero", 3),
    ]:
        spdx_id, key = f"{family[:1]}GPL-{version:.1f}", f"GNU {family} {version}"
        notice = GNU_NOTICE.format(family=family, version=version)
        statement = f"under the GNU {family} General Public License, version {version}"
        tags = [
            (f"SPDX-License-Identifier: {spdx_id}-{scope}", "")
            for scope in ("only", "or-later")
        ]
        yield from _build_templates(
            spdx_id, "copyleft", (notice, key), (statement, key), *tags
        )


def _build_creative_commons_templates() -> Iterator[Template]:
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(code, "restricted")
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        long_form = (
            f"under a Creative Commons {terms} 4.0 International License",
            f"{terms} 4.0",
        )
        yield from _build_templates(
            f"CC-{code}-4.0", category, (f"CC {code} 4.0", ""), long_form
        )
    yield from _build_templates("CC0-1.0", "public_domain", ("CC0 1.0", ""))


TEMPLATES = (
    *_build_software_templates(),
    *_build_gnu_templates(),
    *_build_creative_commons_templates(),
    Template("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
