"""Default phrases and notice templates for the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template. Notices in the same ``family`` may differ by only a word or two."""

    label: str
    family: str
    text: str


# License names mapped to the label assigned on an exact phrase match.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard license notices and their common short forms.
_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "gfdl": "GNU Free Documentation License",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_NAMES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted"
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ],
    "all-rights-reserved": ["All rights reserved."],
}

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(label, "gnu", text)
        for label, name in _GNU_NAMES.items()
        for text in (name, _GNU_NOTICE.format(name))
    ),
    *(
        LicenseTemplate(label, "creative-commons", text)
        for label, name in _CREATIVE_COMMONS_NAMES.items()
        for version in ("3.0", "4.0")
        for text in (f"{label} {version}", f"Creative Commons {name} {version}")
    ),
    *(
        LicenseTemplate(label, label, text)
        for label, texts in _NOTICES.items()
        for text in texts
    ),
)
