import pytest

from salescube.llm.license_expressions import evaluate


@pytest.mark.parametrize(
    ("text", "expression", "restriction"),
    [
        ("mit", "mit", 0.2),
        ("gpl-3.0+ or mit.", "(gpl-3.0+ OR mit)", 0.2),
        ("mit or mpl-2.0 and gpl-2.0", "(mit OR (mpl-2.0 AND gpl-2.0))", 0.2),
        ("(mit or mpl-2.0) and gpl-2.0 */", "((mit OR mpl-2.0) AND gpl-2.0)", 0.7),
        (
            "isc and gpl-2.0 with classpath-exception-2.0",
            "(isc AND (gpl-2.0 WITH classpath-exception-2.0))",
            0.5,
        ),
        (
            "cc0-1.0 and zlib and licenseref-own",
            "((cc0-1.0 AND zlib) AND licenseref-own)",
            1.0,
        ),
        ("cc-by-nc-4.0) or mit", "cc-by-nc-4.0", 0.9),
        ("agpl-3.0\nor mit", "agpl-3.0", 0.8),
        pytest.param("(" * 5000 + "mit" + ")" * 5000, "mit", 0.2, id="deep"),
    ],
)
def test_parses_and_scores_valid_expressions(text, expression, restriction):
    terms = evaluate(text)
    assert (terms.expression, terms.restriction) == (expression, restriction)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "or mit",
        "mit and",
        "(mit or isc",
        "()",
        "(a or b) with c",
        "a with b with c",
    ],
)
def test_malformed_expressions_return_none(text):
    assert evaluate(text) is None
