"""Text templates for common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. If `marker` is set, matches must contain that lowercase word."""

    license: str
    marker: str
    text: str


# Maps each SPDX identifier to its license names, keyed by a distinguishing marker word.
LICENSE_NAMES = {
    "AGPL-3.0": {
        "affero": "GNU Affero General Public License, version 3",
        "agpl": "AGPL-3.0",
    },
    "Apache-2.0": {"apache": "Apache License, Version 2.0"},
    "BSD-2-Clause": {"bsd": "BSD 2-Clause License"},
    "BSD-3-Clause": {"bsd": "BSD 3-Clause License"},
    "BSL-1.0": {"boost": "Boost Software License, Version 1.0"},
    "CC-BY-4.0": {"cc": "CC BY 4.0", "commons": "Creative Commons Attribution 4.0"},
    "CC-BY-NC-4.0": {
        "nc": "CC BY-NC 4.0",
        "noncommercial": "Creative Commons Attribution-NonCommercial 4.0",
    },
    "CC-BY-NC-SA-4.0": {
        "nc": "CC BY-NC-SA 4.0",
        "noncommercial": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    },
    "CC-BY-ND-4.0": {
        "nd": "CC BY-ND 4.0",
        "noderivatives": "Creative Commons Attribution-NoDerivatives 4.0",
    },
    "CC-BY-SA-4.0": {
        "sa": "CC BY-SA 4.0",
        "sharealike": "Creative Commons Attribution-ShareAlike 4.0",
    },
    "CC0-1.0": {"cc": "CC0 1.0 Universal"},
    "EPL-2.0": {"eclipse": "Eclipse Public License 2.0"},
    "GPL-2.0": {"gnu": "GNU General Public License, version 2", "gpl": "GPL-2.0"},
    "GPL-3.0": {"gnu": "GNU General Public License, version 3", "gpl": "GPL-3.0"},
    "ISC": {"isc": "ISC License"},
    "LGPL-2.1": {
        "lesser": "GNU Lesser General Public License, version 2.1",
        "lgpl": "LGPL-2.1",
    },
    "LGPL-3.0": {
        "lesser": "GNU Lesser General Public License, version 3",
        "lgpl": "LGPL-3.0",
    },
    "MIT": {"mit": "MIT License"},
    "MPL-2.0": {"mozilla": "Mozilla Public License, v. 2.0"},
    "Unlicense": {"unlicense": "Unlicense"},
}

# Common notice phrases that reference a license by name.
NOTICE_PHRASES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This file is distributed under the terms of the {}",
)

# The standard grant text that each license prescribes for license files and headers.
GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} This software is provided by the copyright holders and contributors
    "as is" and any express or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission."""
APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at"""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:"""
MOZILLA_GRANT = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

STANDARD_TEMPLATES = (
    LicenseTemplate("AGPL-3.0", "affero", GNU_GRANT.format("Affero General", "3")),
    LicenseTemplate("Apache-2.0", "apache", APACHE_GRANT),
    LicenseTemplate("BSD-2-Clause", "", BSD_GRANT.format("")),
    LicenseTemplate("BSD-3-Clause", "endorse", BSD_GRANT.format(BSD_THIRD_CLAUSE)),
    LicenseTemplate("GPL-2.0", "gnu", GNU_GRANT.format("General", "2")),
    LicenseTemplate("GPL-3.0", "gnu", GNU_GRANT.format("General", "3")),
    LicenseTemplate("ISC", "", ISC_GRANT),
    LicenseTemplate("LGPL-2.1", "lesser", GNU_GRANT.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", "lesser", GNU_GRANT.format("Lesser General", "3")),
    LicenseTemplate("LicenseRef-Proprietary", "reserved", "All rights reserved."),
    LicenseTemplate("MIT", "", MIT_GRANT),
    LicenseTemplate("MPL-2.0", "mozilla", MOZILLA_GRANT),
    LicenseTemplate("Unlicense", "unencumbered", UNLICENSE_GRANT),
    *(
        LicenseTemplate(spdx_id, "spdx", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in LICENSE_NAMES
    ),
    *(
        LicenseTemplate(spdx_id, marker, phrase.format(name))
        for spdx_id, names in LICENSE_NAMES.items()
        for marker, name in names.items()
        for phrase in NOTICE_PHRASES
    ),
)
