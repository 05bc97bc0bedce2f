"""Common wording of licence notices by licence family: short notices, standard headers and licence texts.

Short licences are here as a whole.  Of the long ones it is the opening passage
and the header that they ask for, which any copy of the text has.
"""

from __future__ import annotations

_AS_IS = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, '
          "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE "
          "FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
          "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
          "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu(name: str) -> tuple[str, ...]:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, "
            "either version 3 of the License, or (at your option) any later version.",
            f"GNU {name} Version 3 Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, "
            "but changing it is not allowed.",
            f"You should have received a copy of the GNU {name} along with this program.")


def _creative_commons(short: str, name: str) -> tuple[str, ...]:
    return (f"CC {short} 4.0", f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"Creative Commons {name} 4.0 International")


NOTICES = {
    "AGPL": ("This work is licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL, version 3.", *_gnu("Affero General Public License")),
    "All-rights-reserved": ("All rights reserved.",),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", "License-Identifier: Apache-2.0",
                   "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    "BSD": ("Licensed under the BSD License.", "Released under the 3-Clause BSD License.", "Use of this source code is governed by a BSD-style license.",
            "License-Identifier: BSD-3-Clause", *_BSD, f"{' '.join(_BSD)} {_AS_IS}"),
    "CC-BY": _creative_commons("BY", "Attribution"),
    "CC-BY-NC": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL, version 2.", "Licensed under the GPLv3.",
            "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation.", "License-Identifier: GPL-3.0-or-later",
            *_gnu("General Public License")),
    "ISC": ("Licensed under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."),
    "LGPL": ("Licensed under the GNU Lesser General Public License, version 3.", "Licensed under the LGPL, version 2.1.", "License-Identifier: LGPL-3.0-or-later",
             *_gnu("Lesser General Public License")),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "This software is distributed under the terms of the MIT license.", "License-Identifier: MIT",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."),
    "MPL": ("Licensed under the Mozilla Public License, Version 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public License.", "License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
            "http://mozilla.org/MPL/2.0/.", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to "
            "the creation of, or owns Covered Software."),
    "Public-domain": ("This work is dedicated to the public domain.", "Released under CC0 1.0.", "Creative Commons CC0 1.0 Universal",
                      "This is free and unencumbered software released into the public domain."),
}
