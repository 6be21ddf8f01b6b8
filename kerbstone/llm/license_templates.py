"""Templates for detecting common licenses, keyed by SPDX identifier."""

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """``terms`` is the license category, and ``form`` is ``text``, ``notice`` or ``tag``."""

    license: str
    terms: str
    form: str
    text: str


# Standard license texts and file headers, as published by the license stewards.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
_BSD_2 = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_3 = f"""{_BSD_2}
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version."""

# SPDX identifier -> (terms, standard text, names used in one-line notices).
_SOFTWARE_LICENSES = {
    "MIT": ("permissive", _MIT, ["MIT License"]),
    "ISC": ("permissive", _ISC, ["ISC License"]),
    "BSD-2-Clause": ("permissive", _BSD_2, ["BSD 2-Clause", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", _BSD_3, ["BSD 3-Clause", "New BSD License"]),
    "Apache-2.0": (
        "permissive",
        _APACHE,
        ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    ),
    "MPL-2.0": ("copyleft", _MOZILLA, ["Mozilla Public License 2.0", "MPL 2.0"]),
    "Unlicense": ("public domain", _UNLICENSE, ["Unlicense"]),
}
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return the text, one-line notice and SPDX tag templates for common licenses."""
    templates = [
        LicenseTemplate(
            "All-Rights-Reserved", "reserved", "notice", "All rights reserved"
        )
    ]
    for spdx_id, terms, text, names in _licenses():
        forms = [("text", text)] if text else []
        forms.append(("tag", f"SPDX-License-Identifier: {spdx_id}"))
        prefixes = (
            "under the",
            "under a",
            "licensed under",
            "released under",
            "terms of the",
        )
        forms += [
            ("notice", f"{prefix} {name}") for name in names for prefix in prefixes
        ]
        templates += [LicenseTemplate(spdx_id, terms, *form) for form in forms]
    return templates


def _licenses() -> Iterator[tuple[str, str, str | None, list[str]]]:
    for spdx_id, details in _SOFTWARE_LICENSES.items():
        yield spdx_id, *details
    for abbrev, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = [
                f"{name}, version {short_version}",
                f"{name} v{short_version}",
                f"{abbrev}v{short_version}",
            ]
            yield f"{abbrev}-{version}", "copyleft", _GNU.format(
                name=name, version=short_version
            ), names
    for abbrev, (terms, name) in _CREATIVE_COMMONS.items():
        for version in ("2.0", "3.0", "4.0"):
            names = [f"CC {abbrev} {version}", f"Creative Commons {name} {version}"]
            yield f"CC-{abbrev}-{version}", terms, None, names
    yield "CC0-1.0", "public domain", None, ["CC0"]
