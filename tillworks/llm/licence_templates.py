"""Default notice templates for licence scanning.

The texts are the licences' own public notices and common short forms. Labels are lowercase SPDX
identifiers. Braces mark the key phrases that a text must contain to match the notice.
"""

from __future__ import annotations

# Phrases that always produce their label wherever their words appear consecutively.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

NOTICES = [
    ("apache-2.0", "Licensed under the {Apache License}, {Version 2.0}"),
    ("apache-2.0", "Licensed under the {Apache License 2.0}"),
    (
        "apache-2.0",
        "You may obtain a copy at http://www.{apache.org/licenses/LICENSE-2.0}",
    ),
    ("mit", "Released under the {MIT License}"),
    ("mit", "Licensed under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or "
        "without fee} is hereby granted, {provided that} the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are "
        "permitted} provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "{endorse or promote} products derived from this software without specific {prior written "
        "permission}.",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    ("epl-2.0", "made available under the terms of the {Eclipse Public License} {2.0}"),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version {1.0}."),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    ("cc0-1.0", "{CC0 1.0} Universal"),
    ("gfdl", "under the terms of the {GNU Free Documentation License}"),
]

GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
GNU_NOTICE_FORMATS = [
    "licensed under the {%s}, {version %s}",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {%s} as published by the Free Software Foundation, either {version %s} of the License",
]

CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["3.0", "4.0"]

SPDX_LICENCE_IDS = [
    "mit",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mpl-2.0",
    *GNU_LICENCES,
]


def common_templates() -> list[tuple[str, str]]:
    """Return the default templates as `(label, notice)` pairs."""
    templates = [
        *NOTICES,
        *(
            (spdx_id, f"{{SPDX-License-Identifier: {spdx_id}}}")
            for spdx_id in SPDX_LICENCE_IDS
        ),
    ]
    templates += [
        (label, fmt % licence)
        for label, licence in GNU_LICENCES.items()
        for fmt in GNU_NOTICE_FORMATS
    ]
    for terms, full_name in CREATIVE_COMMONS_TERMS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            label = f"cc-{terms}-{version}"
            templates.append((label, f"Licensed under {{CC {terms} {version}}}"))
            templates.append(
                (label, f"{{Creative Commons {full_name} {version}}} License")
            )
    return templates
