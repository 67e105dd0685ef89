"""Licence notice templates and synthetic training paragraphs generated from them."""

import random
from collections.abc import Mapping, Sequence

UNKNOWN = "unknown"

# Common names and excerpts from the official notices of each licence family.
NOTICES = {
    "agpl": (
        "GNU Affero General Public License",
        "AGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    "apache": (
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    "bsd": (
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-ND 4.0",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "mit": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl": (
        "Mozilla Public License",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "proprietary and confidential",
        "No part of this publication may be reproduced without prior written permission",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
}

# Sentences that share vocabulary with the notices but grant none of the licences above.
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license",
    "The Apache helicopter flew over the foundation",
    "The general public was invited free of charge",
    "All seats are reserved for the human rights conference",
    "A gnu is a lesser known antelope",
    "The creative team met in the commons",
    "Please cc me on the international version",
    "He registered a public domain name for the software",
    "Licensed under the Example Company End User License, version 2",
    "Released under the terms of a separate license agreement",
    "You may not use this room without permission",
    "Mozilla published the source code of a binary",
)

# Boilerplate that precedes a notice and carries no information about its family.
_NOTICE_PREFIXES = (
    "",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under a",
    "This work is licensed under the",
    "Distributed under the terms of the",
    "Text is available under the",
    "SPDX-License-Identifier:",
    "Copyright the authors.",
)
_COPYRIGHT_NOTICE = "Copyright the authors. All rights reserved."


def generate_training_paragraphs(
    notices: Mapping[str, Sequence[str]], hard_negatives: Sequence[str], per_family: int
) -> list[tuple[str, str]]:
    """Return (family, paragraph) pairs of augmented notices and same-vocabulary negatives."""
    rng = random.Random(0)
    words = [
        word for texts in notices.values() for text in texts for word in text.split()
    ]
    words += " ".join(words).replace("-", " ").split()

    def augment(text: str) -> str:
        tokens = text.split()
        retained_tokens = [
            word for word in tokens if len(tokens) < 8 or rng.random() > 0.08
        ]
        noise_tokens = rng.sample(words, rng.choice((0, 0, 1, 2)))
        return " . ".join(
            [
                *noise_tokens,
                f"{rng.choice(_NOTICE_PREFIXES)} {' '.join(retained_tokens)}",
            ]
        )

    paragraphs = []
    for _ in range(per_family):
        for family, texts in notices.items():
            copyright_prefix = _COPYRIGHT_NOTICE * (rng.random() < 0.1)
            paragraphs.append(
                (family, f"{copyright_prefix} {augment(rng.choice(texts))}")
            )
        paragraphs += [
            (UNKNOWN, augment(text)) for text in rng.choices(hard_negatives, k=2)
        ]
        vocabulary = sorted(set(words))
        paragraphs += [
            (UNKNOWN, " x ".join(rng.sample(vocabulary, n))) for n in (1, 1, 2, 3, 6)
        ]
    return paragraphs
