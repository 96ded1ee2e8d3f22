"""Reference notice texts used to detect common licences in files."""

from __future__ import annotations

from typing import NamedTuple


class LicenseNotice(NamedTuple):
    """A licence notice's text and the key phrases that a file must match exactly.

    If `key_phrases` is empty, the entire text must match.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short licence names, which require an exact phrase match.
SHORT_NAMES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

# SPDX identifier prefixes for each licence label.
SPDX_IDENTIFIERS = {
    "agpl": ("AGPL",),
    "apache-2": ("Apache-2.0",),
    "boost": ("BSL-1.0",),
    "bsd": ("0BSD", "BSD"),
    "cc-by": ("CC-BY-3.0",),
    "cc0": ("CC0-1.0",),
    "epl": ("EPL",),
    "gpl-2": ("GPL-2.0",),
    "gpl-3": ("GPL-3.0",),
    "isc": ("ISC",),
    "lgpl": ("LGPL",),
    "mit": ("MIT",),
    "mpl-2": ("MPL-2.0",),
    "unlicense": ("Unlicense",),
    "zlib": ("Zlib",),
}

# Excerpts from the public licence texts and their standard headers.
STANDARD_NOTICES = (
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
    LicenseNotice("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseNotice(
        "boost", "Boost Software License, Version 1.0", ("Boost Software License",)
    ),
    LicenseNotice(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer",
        ("binary form must reproduce", "list of conditions"),
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice(
        "cc-by", "Creative Commons Attribution 4.0 International", ("Attribution 4.0",)
    ),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nd", "CC BY-ND"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0 Universal", ("CC0",)),
    LicenseNotice(
        "epl",
        "under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseNotice(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
        ("permission notice", "substantial portions"),
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseNotice(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote"
        " the original software",
        ("must not be misrepresented", "you wrote"),
    ),
    *(
        LicenseNotice(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifiers in SPDX_IDENTIFIERS.items()
        for identifier in identifiers
    ),
)
