"""License notice templates, keyed by SPDX identifier."""

# Creative Commons condition combinations, and the title wording of each version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{nd}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{nd}",
}
CC_VERSIONS = {
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}
# License names that follow a prefix such as "Licensed under" in one-line notices.
LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "Zlib": ("the zlib License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "MPL-1.1": ("the Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "GPL-1.0": ("the GNU General Public License, version 1",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "GFDL-1.2": ("the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {conditions.format(nd=nd)} {version} {scope} License",
        )
        for code, conditions in CC_CONDITIONS.items()
        for version, (scope, nd) in CC_VERSIONS.items()
    },
}
NOTICE_PREFIXES = ("Licensed under", "Released under")
# This notice grants no rights, but often precedes an actual license grant.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Standard GNU notice, with placeholders for the license name and version.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of the GNU {0}
along with this program."""
# Standard GFDL notice, with a placeholder for the version, and the ending used when a document
# declares no invariant sections.
_GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version {0} or any later version published by the Free Software
Foundation;"""
_GFDL_ENDING = """with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts. A copy
of the license is included in the section entitled "GNU Free Documentation License"."""
# BSD license text, with a placeholder for the third clause.
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {0} THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED."""

# Standard headers, and the grant clauses of short licenses. The full text of a long license also
# contains its header, in the "how to apply" section.
PASSAGES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        """Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission."""
    ),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no
        event will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0. (See accompanying file
        LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)""",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package
        may be copied, such that the Copyright Holder maintains some semblance of artistic control
        over the development of the package, while giving the users of the package the right to use
        and distribute the Package in a more-or-less customary fashion, plus the right to make
        reasonable modifications.""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of
        the Eclipse Public License 2.0 which is available at
        https://www.eclipse.org/legal/epl-2.0/""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1
        (the "License"); you may not use this file except in compliance with the License. You may
        obtain a copy of the License at https://www.mozilla.org/MPL/ Software distributed under the
        License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or
        implied. See the License for the specific language governing rights and limitations under
        the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "GPL-1.0": _GNU_NOTICE.format("General Public License", "1").replace(
        " of the License,", ","
    ),
    "GPL-2.0": _GNU_NOTICE.format("General Public License", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General Public License", "3"),
    "LGPL-2.0": _GNU_NOTICE.format("Library General Public License", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public License", "3"),
    "GFDL-1.2": _GFDL_NOTICE.format("1.2"),
    "GFDL-1.3": _GFDL_NOTICE.format("1.3"),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}
# Headings of long licenses, whose copies often omit the "how to apply" section.
HEADINGS = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and
        conditions of version 3 of the GNU General Public License, supplemented by the additional
        permissions listed below.""",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION",
}

# (SPDX identifier, template text) pairs. A license may have several templates.
TEMPLATES = (
    *PASSAGES.items(),
    *((key, f"{PASSAGES[key]} {_GFDL_ENDING}") for key in ("GFDL-1.2", "GFDL-1.3")),
    *HEADINGS.items(),
    *((key, f"SPDX-License-Identifier: {key}") for key in LICENSE_NAMES),
    *(
        (key, f"{prefix} {name}")
        for key in LICENSE_NAMES
        for name in LICENSE_NAMES[key]
        for prefix in NOTICE_PREFIXES
    ),
)
