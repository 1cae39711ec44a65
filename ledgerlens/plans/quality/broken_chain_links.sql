WITH blocks AS {{all_blocks}}
SELECT child.chain, child.position, child.block_hash, child.parent_position, child.parent_hash,
    if(count(parent.position) = 0, 'parent_missing', 'hash_mismatch') AS problem
FROM blocks AS child
LEFT JOIN blocks AS parent ON parent.chain = child.chain AND parent.position = child.parent_position
WHERE child.position > (SELECT min(position) FROM blocks WHERE chain = child.chain)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) FILTER (parent.block_hash = child.parent_hash) = 0
