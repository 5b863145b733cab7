"""License family names, notice templates and hard negatives for the license classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """``names`` fill templates such as "Licensed under ..."; ``wordings`` are standalone notices."""

    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()


def _build_gnu_notices(name: str) -> tuple[str, ...]:
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        "as published by the Free Software Foundation",
        f"You should have received a copy of the {name} along with this program.",
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    """Build a Creative Commons license family from (abbreviation, terms) pairs."""
    templates = ("CC {0}", "CC-{0}", "CC-{0}-3.0", "CC-{0}-4.0", "Creative Commons {1}")
    return LicenseFamily(
        tuple(
            template.format(*variant) for variant in variants for template in templates
        )
    )


PROPRIETARY = "proprietary"

FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction",
            "The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD-style license",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Licence", "Apache Software License", "Apache-2.0"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "EPL": LicenseFamily(
        ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
        (
            "This program and the accompanying materials are made available under the terms of "
            "the Eclipse Public License",
        ),
    ),
    "GPL": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPLv2",
            "GPLv3",
            "GPL-2.0",
            "GPL-3.0",
            "GPL-2.0-only",
            "GPL-3.0-only",
            "GPL-2.0-or-later",
            "GPL-3.0-or-later",
        ),
        _build_gnu_notices("GNU General Public License"),
    ),
    "LGPL": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv3",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        _build_gnu_notices("GNU Lesser General Public License"),
    ),
    "AGPL": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"),
        _build_gnu_notices("GNU Affero General Public License"),
    ),
    "GFDL": LicenseFamily(
        ("GNU Free Documentation License", "GFDL-1.3"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the "
            "terms of the GNU Free Documentation License",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0-1.0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
            "This work is in the public domain.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# License declaration templates and optional version suffixes for the license name.
DECLARATIONS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "{}",
)
VERSIONS = (
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
)

# This line often precedes a license notice, in which case the license takes precedence.
COPYRIGHT_LINE = "Copyright (c) 2020 The Authors. All rights reserved."

# Sentences that use license vocabulary without declaring any known license family.
HARD_NEGATIVES = (
    "The clerk asked to see a driving license before handing over the keys.",
    "The restaurant is licensed under local law to sell wine.",
    "The prisoners were released under the terms of the treaty.",
    "Researchers at MIT published the results in the spring.",
    "The site runs on an Apache server, version 2.0.",
    "The park is open to the general public free of charge.",
    "All seats are reserved, and all passengers have the same rights.",
    "The House of Commons debated the creative industries.",
    "The domain was registered by a public body.",
    "A gnu crossed the river during the eclipse.",
    "Mozilla released a new version of the browser for BSD systems.",
    "Permission to land was granted without conditions.",
    "Please cc the editor, and send a copy of this document by Friday.",
    "The attribution of this work to the lesser painter is disputed.",
    "You may not use this entrance except in an emergency.",
    "This project is distributed under the terms of a custom license.",
    "See the LICENSE file for the terms that apply to this source code.",
)
