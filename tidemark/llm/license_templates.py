"""Notice templates for common licences, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference text for one variant of a licence notice."""

    license: str
    text: str


# Licence names as they appear in one-line notices such as "Released under ...".
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

# The standard GNU licence header, and the name and version to substitute for each licence.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
    version."""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Grant clauses of the remaining licences, taken from the official texts.
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_GRANTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}

TEMPLATES = (
    *[
        LicenseTemplate(license, f"under {name}")
        for license, names in _LICENSE_NAMES.items()
        for name in names
    ],
    *[
        LicenseTemplate(license, f"SPDX-License-Identifier: {license}")
        for license in (*_LICENSE_NAMES, "Unlicense")
    ],
    *[
        LicenseTemplate(license, _GNU_HEADER.format(*header_args))
        for license, header_args in _GNU_LICENSES.items()
    ],
    *[LicenseTemplate(license, text) for license, text in _GRANTS.items()],
)

# Adding, removing or replacing any of these words changes the licence or invalidates the notice.
DISTINGUISHING_WORDS = frozenset(
    """affero apache bsd commercial except gnu isc lesser mit mozilla nc nd neither no noderivatives non noncommercial
    nor not only prohibited sa sell sharealike with without""".split()
)
