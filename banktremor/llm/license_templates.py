"""Reference text used to train the license classifier and verify its predictions."""

# Standard notices and distinctive paragraphs of public licenses, keyed by license family.
LICENSE_TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GFDL": (
        "Licensed under the GNU Free Documentation License, Version 1.3.",
        "SPDX-License-Identifier: GFDL-1.3",
        "The purpose of this License is to make a manual, textbook, or other functional and useful document free.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GNU GPL.",
        "Licensed under the GPL.",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the GNU Library General Public License, version 2.",
        "Licensed under the LGPL.",
        "SPDX-License-Identifier: LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
        "This license, the Lesser General Public License, applies to some specially designated software.",
        "This license, the Library General Public License, applies to some specially designated software.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "The MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        "The contents of this file are subject to the Mozilla Public License Version 1.1.",
        '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public '
        "License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
        "without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Phrases that distinguish license families. A template containing one only confirms paragraphs that also contain it.
NAME_MARKERS = (
    "affero general public",
    "agpl",
    "apache",
    "bsd",
    "cc by",
    "cc by nc",
    "cc by nd",
    "cc by sa",
    "cc0",
    "commons attribution",
    "commons attribution noderivatives",
    "commons attribution noncommercial",
    "commons attribution sharealike",
    "free documentation",
    "gfdl",
    "gnu general public",
    "gpl",
    "isc",
    "lesser general public",
    "lgpl",
    "library general public",
    "mit",
    "mozilla public",
    "mpl",
    "public domain",
)

# Phrases found only in the full texts of licenses that reference others, and the families those texts reference.
FULL_TEXT_MARKERS = (
    "applies to some specially designated",
    "license incorporates the terms",
    "license is a free copyleft",
    "license is intended to guarantee",
    "make a manual textbook",
    "secondary license means",
)
CROSS_REFERENCED_FAMILIES = {
    "AGPL": ("GPL",),
    "GFDL": ("CC-BY-SA", "GPL"),
    "GPL": ("AGPL", "LGPL"),
    "LGPL": ("AGPL", "GPL"),
    "MPL": ("AGPL", "GPL", "LGPL"),
}

# Copyright boilerplate that also appears at the top of open license notices.
RIGHTS_RESERVED_MARKER = "all rights reserved"

# Notice prefixes that are common to all families and so carry no signal for classification.
NOTICE_PREFIXES = (
    "",
    "This work is licensed under the",
    "This program is released under the terms of the",
    "This software is distributed under the",
    "The source code is available under a",
)

# Synthetic hard negatives: sentences that use license vocabulary but declare none of the families above.
UNKNOWN_EXAMPLES = (
    "Licensed under the terms of our own community license, version 1.0.",
    "This work is licensed under the Open Example Public License, version 2.",
    "Released under a custom license; see the LICENSE file.",
    "SPDX-License-Identifier: LicenseRef-custom",
    "The suspect was released under the terms of a bail agreement.",
    "You may not fish in the lake without a license.",
    "The general public has rights that the law protects.",
    "All seats in the front row are reserved.",
    "She studied at MIT and now works on free software.",
    "The Apache helicopter was shown to the general public.",
    "Version 2.0 of the program was released and distributed to any person who asked for a copy.",
    "The creative writing group meets on the commons.",
    "Permission is granted to park in front of the library.",
    "A gnu is a large antelope.",
)
