"""License notice templates (standard headers and one-line statements), keyed by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. A license may have several."""

    license: str
    wording: str


_BSD_HEADER = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_NO_ENDORSEMENT_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
_HEADERS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions: The above copyright notice and this permission notice shall be included in
        all copies or substantial portions of the Software.""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_HEADER,
    "BSD-3-Clause": _BSD_HEADER + _NO_ENDORSEMENT_CLAUSE,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
    the Free Software Foundation, either version {version} of the License"""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "ISC": "the ISC License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "CC0-1.0": "CC0 1.0",
}


def build_standard_templates() -> list[Template]:
    """Build templates for the standard headers, plus a one-line statement and an SPDX tag for each named license."""
    templates, names = list(_HEADERS.items()), list(_LICENSE_NAMES.items())
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        templates.append((spdx_id, _GNU_HEADER.format(name=name, version=version)))
        names.append((spdx_id, f"the {name}, version {version}"))
    for variant in _CREATIVE_COMMONS_VARIANTS:
        full_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{variant}-{version}"
            names += [
                (spdx_id, f"CC {variant} {version}"),
                (spdx_id, f"a Creative Commons {full_name} {version}"),
            ]
    templates += [(spdx_id, f"Licensed under {name}") for spdx_id, name in names]
    templates += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(names)
    ]
    return [Template(spdx_id, " ".join(text.split())) for spdx_id, text in templates]
