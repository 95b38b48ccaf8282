"""Templates for common license notices and short license references, labeled by SPDX identifier."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission.
"""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_MPL = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at
"""
_ZLIB = """
    Permission is granted to anyone to use this software for any purpose, including commercial applications,
    and to alter it and redistribute it freely, subject to the following restrictions
"""
_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
    the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_TEMPLATES = [
    ("MIT", _MIT),
    ("MIT", "under the MIT License"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _BSD_NO_ENDORSEMENT),
    ("ISC", _ISC),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Zlib", _ZLIB),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *[
        (spdx_id, template.format(title=title, version=version))
        for spdx_id, title, version in _GNU_LICENSES
        for template in (_GNU, "{title}, version {version}", "{title} v{version}")
    ],
    *[
        (f"CC-{code}-{version}", f"{prefix} {version}")
        for code, title in _CREATIVE_COMMONS.items()
        for prefix in (f"CC {code}", f"Creative Commons {title}")
        for version in ("3.0", "4.0")
    ],
]

_HEADING_FORMATS = ("SPDX-License-Identifier: {}", "{} License", "License: {}")

NOTICES = (
    *_NOTICE_TEMPLATES,
    *[
        (spdx_id, heading.format(spdx_id))
        for spdx_id in dict(_NOTICE_TEMPLATES)
        for heading in _HEADING_FORMATS
    ],
    ("LicenseRef-AllRightsReserved", "All rights reserved."),
)
