"""Notice templates for detecting common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice. A match must contain every key phrase, or the full text if none is set."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases whose matches are reported by position.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)


def _build_gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, ...]:
    return (
        LicenseTemplate(label, f"GNU {name} Public License, version {version}"),
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            f"License as published by the Free Software Foundation; either version {version} of "
            "the License",
            (f"GNU {name} Public License", f"version {version}"),
        ),
    )


def _build_creative_commons_templates(
    terms: str, name: str
) -> tuple[LicenseTemplate, ...]:
    return (
        LicenseTemplate(f"cc-{terms}", f"Creative Commons {name}"),
        LicenseTemplate(f"cc-{terms}", f"creativecommons.org/licenses/{terms}/4.0"),
    )


# Maps SPDX identifiers to license labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3",
    "AGPL-3.0": "agpl-3",
}

# The wording comes from each license's standard notice.
TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate("apache-2", "apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("for any purpose", "with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *_build_gnu_templates("gpl-2", "General", "2"),
    *_build_gnu_templates("gpl-3", "General", "3"),
    *_build_gnu_templates("lgpl-2.1", "Lesser General", "2.1"),
    *_build_gnu_templates("lgpl-3", "Lesser General", "3"),
    *_build_gnu_templates("agpl-3", "Affero General", "3"),
    *_build_creative_commons_templates("by", "Attribution 4.0"),
    *_build_creative_commons_templates("by-nc", "Attribution-NonCommercial"),
    *_build_creative_commons_templates("by-nd", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("by-sa", "Attribution-ShareAlike"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_LABELS.items()
    ),
)
