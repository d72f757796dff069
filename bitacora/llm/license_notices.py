"""Default notice templates for license detection."""

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """Standard wording of a license notice. Phrases in square brackets are mandatory; the first anchors the match."""

    label: str
    wording: str


# SPDX identifier of each license, without the "-only" or "-or-later" suffix, and common short names.
SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "bsl-1": "BSL-1.0",
    "epl-2": "EPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}
SHORT_NAMES = {
    "AGPLv3": "agpl-3",
    "GPLv2": "gpl-2",
    "GPLv3": "gpl-3",
    "LGPLv2": "lgpl",
    "LGPLv3": "lgpl",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Standard notices and opening sentences of common licenses, as published by the license stewards.
NOTICES = (
    *(
        NoticeTemplate(label, f"[SPDX-License-Identifier: {identifier}]")
        for label, identifier in SPDX_IDENTIFIERS.items()
    ),
    *(
        NoticeTemplate(label, f"Licensed under the GNU [{name}]")
        for name, label in SHORT_NAMES.items()
    ),
    NoticeTemplate(
        "agpl-3",
        "under the terms of the [GNU Affero General Public License] [version 3]",
    ),
    NoticeTemplate("all-rights-reserved", "[All rights reserved]"),
    NoticeTemplate("apache-2", "Licensed under the [Apache License, Version 2].0"),
    NoticeTemplate(
        "apache-2",
        "You may obtain a copy of the License at www.[apache.org/licenses/LICENSE-2.0]",
    ),
    NoticeTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted provided]"
        " that the following conditions are met",
    ),
    NoticeTemplate(
        "bsl-1", "Distributed under the [Boost Software License], Version 1.0"
    ),
    *(
        NoticeTemplate("cc-by", f"Licensed under [CC BY {version}]")
        for version in CC_VERSIONS
    ),
    *(
        NoticeTemplate(
            "cc-by",
            f"Licensed under a [Creative Commons Attribution {version}] License",
        )
        for version in CC_VERSIONS
    ),
    NoticeTemplate("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    NoticeTemplate(
        "cc-by-nc",
        "Licensed under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    NoticeTemplate("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    NoticeTemplate(
        "cc-by-nd",
        "Licensed under a [Creative Commons Attribution-NoDerivatives] 4.0 International License",
    ),
    NoticeTemplate("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    NoticeTemplate(
        "cc-by-sa",
        "Licensed under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    NoticeTemplate("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    NoticeTemplate(
        "epl-2", "made available under the terms of the [Eclipse Public License] [2.0]"
    ),
    NoticeTemplate(
        "gpl-2", "under the terms of the [GNU General Public License] [version 2]"
    ),
    NoticeTemplate(
        "gpl-3", "under the terms of the [GNU General Public License] [version 3]"
    ),
    NoticeTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee]"
        " is hereby granted",
    ),
    NoticeTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    NoticeTemplate("mit", "Released [under the MIT License]"),
    NoticeTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software [without restriction]",
    ),
    NoticeTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    NoticeTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
