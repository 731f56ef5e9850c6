"""Default licence notice templates, named by SPDX identifier where one exists."""

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template. ``deciding`` lists the key phrases in ``text`` that identify it."""

    license: str
    text: str
    deciding: tuple[str, ...] = ()


# One-line notices combine a verb, a connector and one of a licence's common names.
GRANT_VERBS = (
    "Licensed",
    "Released",
    "Distributed",
    "Available",
    "This work is licensed",
)
GRANT_CONNECTORS = ("under", "under the terms of")
LICENSE_NAMES = {
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "ISC": ("the ISC License",),
    "MIT": ("the MIT License",),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ),
    "Unlicense": ("the Unlicense",),
}
# The GNU licences with their titles and versions.
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Creative Commons licence terms, their valid combinations, and versions.
CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# The standard grants and file headers that these licences publish for use in other works.
# Brackets mark the key phrases, which must match verbatim.
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the [{title}] as published by the Free Software Foundation, either [version {version}] of "
    "the License, or (at your option) any later version."
)
GNU_SINGLE_VERSION_GRANT = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the [{title} version {version}] as published by the Free Software Foundation."
)
BSD_GRANT = (
    "[Redistribution and use in source and binary forms], with or without modification, are "
    "permitted provided that the following conditions are met:"
)
BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer."
)
BSD_BINARY = (
    "[Redistributions in binary form] must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
BSD_ADVERTISING = (
    "[All advertising materials] mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the organization."
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "[endorse or promote] products derived from this software without specific prior written "
    "permission."
)
BSD_CONDITIONS = {
    "BSD": (BSD_SOURCE,),
    "BSD-2-Clause": (BSD_SOURCE, BSD_BINARY),
    "BSD-3-Clause": (BSD_SOURCE, BSD_BINARY, BSD_ENDORSEMENT),
    "BSD-4-Clause": (BSD_SOURCE, BSD_BINARY, BSD_ADVERTISING, BSD_ENDORSEMENT),
}
HEADERS = {
    "Apache-2.0": (
        'Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, [provided that the above copyright notice] and this "
        "permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, [subject to the following] conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If "
        "a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}


def _version_variants(version: str) -> list[str]:
    return [version] if "." in version else [version, f"{version}.0"]


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for license, names in LICENSE_NAMES.items():
        yield from product([license], names)
    for license, (title, version) in GNU_LICENSES.items():
        for prefix, number in product(("version ", "v"), _version_variants(version)):
            yield license, f"the {title}, {prefix}{number}"
    for kind, (version, scope) in product(CC_KINDS, CC_VERSIONS.items()):
        terms = "-".join(map(CC_TERMS.get, kind.split("-")))
        terms = (
            terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        )
        suffixes = (
            f"{version} {scope} License",
            f"{version} License",
            f"License {version}",
        )
        yield f"CC-{kind}-{version}", f"CC {kind} {version}"
        for article, suffix in product(("a", "the"), suffixes):
            yield f"CC-{kind}-{version}", f"{article} Creative Commons {terms} {suffix}"


def _iter_annotated_notices() -> Iterator[tuple[str, str]]:
    for (license, name), verb, connector in product(
        _iter_license_names(), GRANT_VERBS, GRANT_CONNECTORS
    ):
        yield license, f"{verb} [{connector} {name}]"
    for license in dict(_iter_license_names()):
        for suffix in ("", "-only", "-or-later") if license in GNU_LICENSES else ("",):
            yield license, f"[SPDX-License-Identifier: {license}{suffix}]"
    for license, (title, version) in GNU_LICENSES.items():
        for grant, number in product(
            (GNU_GRANT, GNU_SINGLE_VERSION_GRANT), _version_variants(version)
        ):
            yield license, grant.format(title=title, version=number)
    for license, conditions in BSD_CONDITIONS.items():
        numbered = (
            f"{number}. {condition}" for number, condition in enumerate(conditions, 1)
        )
        yield from (
            (license, " ".join([BSD_GRANT, *terms])) for terms in (conditions, numbered)
        )
    yield from HEADERS.items()


TEMPLATES = tuple(
    LicenseTemplate(
        license, re.sub(r"[][]", "", notice), tuple(re.findall(r"\[(.*?)]", notice))
    )
    for license, notice in _iter_annotated_notices()
)
