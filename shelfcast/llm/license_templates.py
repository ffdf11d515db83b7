"""Default license notice templates for license scanning."""

from collections.abc import Iterator
from itertools import product

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either version {version} of the License, or (at your option) any later version."
)
# Identifier, full name and published versions of the GNU licenses.
_GNU_LICENSE_FAMILIES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
# Abbreviations and full names of the Creative Commons license terms.
_CC_TERMS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Identifiers matched in SPDX tags. GNU and Creative Commons identifiers are matched anywhere in the text.
_SPDX_IDS = (
    "0BSD Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 ISC MIT "
    "MPL-2.0 Unlicense Zlib"
).split()
# Common one-line notices and opening grant clauses of other licenses, labeled by SPDX identifier where one exists.
_NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def standard_templates() -> list[tuple[str, str]]:
    """Return the default templates as (license identifier, notice text) pairs."""
    tags = [
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _SPDX_IDS
    ]
    return [*_NOTICES, *tags, *_gnu_templates(), *_cc_templates()]


def _gnu_templates() -> Iterator[tuple[str, str]]:
    for family, name, versions in _GNU_LICENSE_FAMILIES:
        yield family, name
        for version in versions:
            identifier = f"{family}-{float(version)}"
            grant = _GNU_GRANT.format(name=name, version=version)
            for text in (
                identifier,
                f"{family}v{version}",
                f"{name}, version {version}",
                grant,
            ):
                yield identifier, text


def _cc_templates() -> Iterator[tuple[str, str]]:
    for terms, full_name in _CC_TERMS:
        # NoDerivatives was called NoDerivs before version 4.0, and notices use the two interchangeably.
        names = sorted(
            {
                f"Creative Commons {name}"
                for name in (full_name, full_name.replace("atives", "s"))
            }
        )
        yield from ((f"CC-{terms}", name) for name in names)
        names += [f"CC {terms}", f"creativecommons.org/licenses/{terms}"]
        for name, version in product(names, _CC_VERSIONS):
            yield f"CC-{terms}-{version}", f"{name} {version}"
