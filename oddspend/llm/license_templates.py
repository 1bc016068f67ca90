"""Default notice templates for licence detection."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """A notice text to match, with the licence and category it indicates."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to its category, followed by the names used for it in licence notices.
_LICENSES = {
    "CC0-1.0": ("public_domain", "CC0 1.0"),
    "Unlicense": ("public_domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "the Apache License, Version 2.0"),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License 2.0"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)

# Clauses that grant or reserve rights, quoted from each licence's text or standard header.
_GRANTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction',
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public License", 3),
    "GPL-2.0": _GNU_NOTICE.format("General Public License", 2),
    "GPL-3.0": _GNU_NOTICE.format("General Public License", 3),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public License", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

TEMPLATES = (
    *(
        Template(license, _LICENSES[license][0], text)
        for license, text in _GRANTS.items()
    ),
    *(
        Template(license, category, f"{verb} under {name}")
        for license, (category, *names) in _LICENSES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed")
    ),
)
