"""Text templates for detecting common licenses."""

# Standard notices and opening clauses, keyed by SPDX identifier. Text shared by two versions of a
# license is kept short, so that the version determines the match.
LICENSE_TEMPLATES = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "Foundation, either version 3 of the License",
    ),
    "LGPL-2.1": (
        "Lesser General Public License, version 2.1",
        "Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": ("Lesser General Public License, version 3",),
    "AGPL-3.0": ("under the terms of the GNU Affero General Public License",),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
