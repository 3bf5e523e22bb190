"""License detection templates: common license names, standard notices, and full texts loaded from files.

Double braces mark required phrases, which distinguish a license from similar ones.
"""

from collections.abc import Iterator
from pathlib import Path

# Versioned license names, mapped to their SPDX identifier prefix and known versions.
_FAMILIES = {
    "Affero General Public License": ("AGPL", "1.0 3.0"),
    "Apache License": ("Apache", "1.0 1.1 2.0"),
    "Apache Software License": ("Apache", "1.0 1.1 2.0"),
    "Artistic License": ("Artistic", "1.0 2.0"),
    "Boost Software License": ("BSL", "1.0"),
    "Common Development and Distribution License": ("CDDL", "1.0 1.1"),
    "Eclipse Public License": ("EPL", "1.0 2.0"),
    "GNU Affero General Public License": ("AGPL", "1.0 3.0"),
    "GNU Free Documentation License": ("GFDL", "1.1 1.2 1.3"),
    "GNU General Public License": ("GPL", "1.0 2.0 3.0"),
    "GNU Lesser General Public License": ("LGPL", "2.0 2.1 3.0"),
    "GNU Library General Public License": ("LGPL", "2.0"),
    "Mozilla Public License": ("MPL", "1.0 1.1 2.0"),
}

# Phrases that refer to other licenses, keyed by SPDX identifier.
_NAMES = {
    "Apache-2.0": ["Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "ISC": ["under the ISC License"],
    "MIT": ["under the MIT License", "under the terms of the MIT License"],
    "Unlicense": ["under the Unlicense"],
}

# Creative Commons license conditions and their valid combinations.
_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Standard license headers, or the opening text of the license itself.
_GNU_GRANT = (
    "under the terms of the %s as published by the Free Software Foundation, %s"
)
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the %s as published by
the Free Software Foundation, either %s of the License, or (at your option) any later version."""
_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_NOTICES = {
    "Apache-2.0": """Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package may be copied, such
        that the Copyright Holder maintains some semblance of {{artistic control}} over the development of the
        package""",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": _BSD_NOTICE
    + """3. Neither the name of the copyright holder nor the names of its contributors may be used to
        {{endorse or promote}} products derived from this software without specific prior written permission.""",
    "BSD-4-Clause": _BSD_NOTICE
    + """3. All {{advertising materials}} mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the organization. 4. Neither the name of the
        copyright holder nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, {{subject to}} the following
        conditions:""",
    "MPL-1.1": """The contents of this file are subject to the {{Mozilla Public License Version 1.1}} (the "License");
        you may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(license, text)`` templates for the names, titles, SPDX tags and notices of common licenses.

    A license grant with a missing or unknown version maps to ``LicenseRef-<prefix>-unknown-version``.
    """
    name_templates = [
        *_versioned_names(),
        *_creative_commons_names(),
        *((spdx_id, text) for spdx_id, texts in _NAMES.items() for text in texts),
    ]
    tag_templates = [
        (spdx_id, f"License-Identifier: {spdx_id}")
        for spdx_id in dict(name_templates)
        if not spdx_id.startswith("LicenseRef")
    ]
    return [
        *(
            (spdx_id, _mark_required(text))
            for spdx_id, text in name_templates + tag_templates
        ),
        *_gnu_notices(),
        *_NOTICES.items(),
    ]


def templates_from_folder(folder: str) -> list[tuple[str, str]]:
    """Load full-text templates from UTF-8 files named after their licenses, with an optional .txt extension."""
    files = sorted(
        path
        for path in Path(folder).iterdir()
        if path.is_file() and not path.is_symlink()
    )
    return [
        (path.name.removesuffix(".txt"), path.read_text(encoding="utf-8"))
        for path in files
    ]


def _mark_required(text: str) -> str:
    return "{{%s}}" % text


def _versioned_names() -> Iterator[tuple[str, str]]:
    for name, (spdx_prefix, versions) in _FAMILIES.items():
        grant = f"under the terms of the {name}"
        yield from (
            (f"LicenseRef-{spdx_prefix}-unknown-version", text)
            for text in (grant, f"{name}, version")
        )
        for version in versions.split():
            for number in dict.fromkeys([version, version.removesuffix(".0")]):
                for suffix in (
                    f", version {number}",
                    f" v{number}",
                    f" v. {number}",
                    f" {number}",
                ):
                    # Skip a bare integer after the name, since it could be a section number.
                    if suffix[1:] != number or "." in number:
                        yield from (
                            (f"{spdx_prefix}-{version}", phrase + suffix)
                            for phrase in (name, grant)
                        )


def _creative_commons_names() -> Iterator[tuple[str, str]]:
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CONDITIONS[condition] for condition in variant.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            texts = f"CC {variant} {version}", f"Creative Commons {full_name} {version}"
            yield from ((f"CC-{variant}-{version}", text) for text in texts)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for name, (spdx_prefix, versions) in _FAMILIES.items():
        for version in versions.split() if spdx_prefix.endswith("GPL") else ():
            required_phrases = _mark_required(name), _mark_required(
                f"version {version.removesuffix('.0')}"
            )
            yield from (
                (f"{spdx_prefix}-{version}", notice % required_phrases)
                for notice in (_GNU_NOTICE, _GNU_GRANT)
            )
