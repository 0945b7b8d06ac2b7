-- Which keyword lists column_name hits: email, phone, name, and words that rule out names.
struct_pack(
    email_hit := regexp_matches(lower(column_name), 'correio|correo|mail'),
    phone_hit := regexp_matches(lower(column_name),
        'cell|celular|fone|mobile|movel|movil|number|numero|phone|tel|whatsapp'),
    name_hit := regexp_matches(lower(column_name),
        'approver|aprovador|assigned|author|autor|client|contact|contato|creator|criador|'
        || 'customer|name|nombre|nome|owner|person|pessoa|proprietario|reviewer|revisor|user|'
        || 'usuario'),
    veto_hit := regexp_matches(lower(column_name),
        'amount|assunto|content|conteudo|data|date|descricao|description|email|id|item|nota|'
        || 'note|observacao|observacoes|observation|phone|preco|price|product|produto|project|'
        || 'projeto|quantia|subject|telefone|text|title|titulo|valor|value')
)
