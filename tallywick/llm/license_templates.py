"""Notice templates for common licenses, covering the official wording and common short forms."""

import re
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Notice text that identifies the license ``label``.

    Licenses in the same ``family`` have very similar wording, so only the best match per family is kept.
    """

    label: str
    family: str
    text: str

    @property
    def name(self) -> str:
        """The label without its numeric suffix, if any."""
        return re.sub(r"-[\d.]+$", "", self.label)


# Short phrases that unambiguously identify a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU_LICENSES = {
    "gpl-2": ("GNU General Public License", "2"),
    "gpl-3": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3": ("GNU Lesser General Public License", "3"),
    "agpl-3": ("GNU Affero General Public License", "3"),
}
_GNU_WORDINGS = (
    "under the {name}, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
)

_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
}
_CC_LICENSES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_WORDINGS = (
    "under CC {code}",
    "under a Creative Commons {name} 4.0 International License",
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate("apache-2", "apache", "Apache License, Version 2"),
    LicenseTemplate(
        "apache-2",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("bsd-2", "bsd", _BSD_CONDITIONS),
    LicenseTemplate("bsd-3", "bsd", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved."),
    *(
        LicenseTemplate(label, "gnu", template.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENSES.items()
        for template in _GNU_WORDINGS
    ),
    *(
        LicenseTemplate(
            f"cc-{code}",
            "cc",
            template.format(
                code=code, name="-".join(map(_CC_TERMS.get, code.split("-")))
            ),
        )
        for code in _CC_LICENSES
        for template in _CC_WORDINGS
    ),
)
