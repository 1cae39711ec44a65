"""JSON-RPC parsing shared by Solana and Ethereum, where one response contains a block and all its transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.functions.columns import with_pushdown_barrier
from ledgerlens.functions.json_bodies import ANY_OBJECT, ANY_VALUE, parse_body
from ledgerlens.ingest.chain import Chain


class RpcChain(Chain):
    block_type: str
    hash_member: str
    # Whether an error member in the response indicates a failure rather than an absent block.
    error_member_fails: bool

    def parse(self, responses: DataFrame, skim: bool = False) -> DataFrame:
        """Add the parsed ``result`` of each block response, which is valid only where ``fits`` is true.

        The HTTP status is only used to classify a failure and never causes one.
        A block's body is parsed a second time only if it does not match the declared schema.
        """
        block_schema = _response_schema(ANY_OBJECT if skim else self.block_type)
        typed = parse_body(
            responses,
            {"reply": block_schema},
            "if(kind = 'block', 'reply', NULL)",
            "fits",
        )
        parsed = parse_body(
            typed,
            {"other": _response_schema(ANY_VALUE)},
            "if(fits, NULL, 'other')",
            "is_other_json",
        )

        def is_present(field_path: str) -> str:
            return f"if(fits, reply{field_path} IS NOT NULL, is_other_json AND other{field_path} IS NOT NULL)"

        rpc_error_sql = f"({self.error_member_fails} AND {is_present('.error')}) OR (kind = 'tip' AND NOT {is_present('.result')})"
        failure_sql = f"""CASE
            WHEN error IS NOT NULL THEN 'transport'
            WHEN {is_present("")} AND NOT ({rpc_error_sql}) THEN NULL
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_status'
            ELSE if({is_present("")}, 'rpc_error', 'invalid_json')
        END"""
        return parsed.selectExpr(
            "*",
            "reply.result",
            f"{failure_sql} AS failure",
            f"NOT {is_present('.result')} AS absent",
        )

    def with_shape(self, parsed: DataFrame) -> DataFrame:
        """Add ``is_block``: whether the result is a non-empty object, counting members outside the schema.

        The body is reparsed only if the hash is missing.
        """
        has_members = f"result.{self.hash_member} IS NOT NULL OR get_json_object(body, '$.result') != '{{}}'"
        return with_pushdown_barrier(
            parsed, is_block=f"fits AND result IS NOT NULL AND ({has_members})"
        )


def parse_rpc_results(responses: DataFrame, result_type: str) -> DataFrame:
    """Return the ``cycle_id`` and ``result`` of each response whose result matches the given type."""
    parsed = parse_body(
        responses, {"reply": _response_schema(result_type)}, "'reply'", "fits"
    )
    return parsed.filter("fits").select("cycle_id", "reply.result")


def _response_schema(result_type: str) -> str:
    return f"struct<result:{result_type}, error:{ANY_VALUE}>"
