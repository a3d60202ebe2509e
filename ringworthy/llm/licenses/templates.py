"""Text templates for identifying common licences."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-Proprietary"

_BSD_SOURCE_AND_BINARY = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability
    and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage."""


def _build_gnu_templates(title: str, version: str, release_date: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {title}, version {version}.",
        f"GNU {title}, Version {version}, {release_date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU {title} as published by the Free Software Foundation, either version {version}
        of the License, or (at your option) any later version. This program is distributed in the
        hope that it will be useful, but without any warranty; without even the implied warranty of
        merchantability or fitness for a particular purpose. See the GNU {title} for more details.
        You should have received a copy of the GNU {title} along with this program.""",
    ]


def _build_creative_commons_templates(short_name: str, full_name: str) -> list[str]:
    return [
        f"Licensed under CC {short_name} 4.0.",
        f"This work is licensed under a Creative Commons {full_name} 4.0 International License.",
    ]


# Keyed by SPDX identifier. Templates cover each licence's usual one-line notice, its title, and its
# standard header (or the full text for short licences).
TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates(
        "Affero General Public License", "3", "19 November 2007"
    ),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0, January 2004, http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "as is" basis,
        without warranties or conditions of any kind, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_SOURCE_AND_BINARY + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_SOURCE_AND_BINARY + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ],
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0.",
        "Creative Commons Legal Code, CC0 1.0 Universal",
    ],
    "GPL-2.0": _build_gnu_templates("General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Released under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies. The software is provided "as is" and the author disclaims all
        warranties with regard to this software including all implied warranties of
        merchantability and fitness. In no event shall the author be liable for any special,
        direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
        use, data or profits, whether in an action of contract, negligence or other tortious
        action, arising out of or in connection with the use or performance of this software.""",
    ],
    "LGPL-2.1": _build_gnu_templates(
        "Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "Lesser General Public License", "3", "29 June 2007"
    ),
    PROPRIETARY: ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. The software is provided "as is", without warranty of any kind,
        express or implied, including but not limited to the warranties of merchantability, fitness
        for a particular purpose and noninfringement. In no event shall the authors or copyright
        holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the
        use or other dealings in the software.""",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}
