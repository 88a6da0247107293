"""Templates for common license notices, keyed by SPDX identifier where one exists."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    terms: str
    notice: str


# License categories, from least to most restrictive.
TERMS = ("public_domain", "permissive", "share_alike", "restricted")

_NOTICES = {
    ("CC0-1.0", "public_domain"): (
        "This work is marked with CC0 1.0",
        "Licensed under CC0 1.0",
    ),
    ("Unlicense", "public_domain"): (
        "This is free and unencumbered software released into the public domain",
    ),
    ("MIT", "permissive"): (
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("ISC", "permissive"): (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("BSD", "permissive"): (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    ("BSD-2-Clause", "permissive"): ("Licensed under the BSD 2-Clause License",),
    ("BSD-3-Clause", "permissive"): ("Licensed under the BSD 3-Clause License",),
    ("Apache-2.0", "permissive"): (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache 2.0 License",
    ),
    ("MPL-2.0", "share_alike"): (
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("All-Rights-Reserved", "restricted"): ("All rights reserved",),
}
_WITHOUT_SPDX_NAME = ("BSD", "All-Rights-Reserved")

# GNU licenses: SPDX identifier -> (name, version).
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons licenses: condition codes -> (full name, terms).
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "share_alike"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}


def standard_templates() -> list[Template]:
    """Return notice templates for common software and content licenses."""
    notices = dict(_NOTICES)
    for license_id, (name, version) in _GNU.items():
        notices[license_id, "share_alike"] = (
            f"Licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
        )
    for conditions, (name, terms) in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices[f"CC-{conditions}-{version}", terms] = (
                f"Licensed under CC {conditions} {version}",
                f"Licensed under a Creative Commons {name} {version}",
            )
    for license_id, terms in notices:
        if license_id not in _WITHOUT_SPDX_NAME:
            notices[license_id, terms] += (f"SPDX-License-Identifier: {license_id}",)
    return [
        Template(*key, notice)
        for key, variants in notices.items()
        for notice in variants
    ]
