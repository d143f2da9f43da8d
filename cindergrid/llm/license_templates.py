"""Templates for license detection: one-line statements and standard license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


# License names as they appear in "licensed under ..." statements, keyed by SPDX ID.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "MPL 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL 2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL 3.0"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "LGPL 2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL 3.0"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL 3.0"),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

# Grant clauses and standard file headers, as specified by each license.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License."""

MPL_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

TEMPLATES = (
    *(
        LicenseTemplate(license_id, f"Licensed under {name}")
        for license_id, names in LICENSE_NAMES.items()
        for name in names
    ),
    LicenseTemplate("MIT", MIT_GRANT),
    LicenseTemplate("ISC", ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", BSD_GRANT),
    LicenseTemplate("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", APACHE_HEADER),
    LicenseTemplate("MPL-2.0", MPL_HEADER),
    LicenseTemplate("GPL-2.0-or-later", GNU_HEADER.format("General", "2")),
    LicenseTemplate("GPL-3.0-or-later", GNU_HEADER.format("General", "3")),
    LicenseTemplate("LGPL-2.1-or-later", GNU_HEADER.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0-or-later", GNU_HEADER.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0-or-later", GNU_HEADER.format("Affero General", "3")),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
