import pytest

from tests.llm.corpora import make_edge_case_documents, write_documents


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("odd"), make_edge_case_documents())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
